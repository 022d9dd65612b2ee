"""Jobs that look at many reporting days or many clients at once.

``PortfolioHistory`` computes the metrics of all month ends in one plan: a client at a month
end is treated as a client of its own, whose books are the rows received by then.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import books as B
from ledgerflow.operators import metrics as M
from ledgerflow.operators import peers
from ledgerflow.operators import trends
from ledgerflow.params import RunParams
from ledgerflow.plans.context import client_table, portfolio
from ledgerflow.plans.portfolio import Portfolio
from ledgerflow.sources.tables import Books, new_location, write_new


@dataclass(frozen=True)
class OwnMonthEnd(RunParams):
    """Run parameters under which every row is computed as of its own month end."""

    @property
    def last_day(self) -> Column:
        return F.col("client_id.day")


@dataclass(frozen=True)
class OwnDay(RunParams):
    """Run parameters under which every row is computed as of its column ``day``."""

    @property
    def last_day(self) -> Column:
        return F.col("day")


def month_ends(first: str, last: str) -> list[dt.date]:
    """Last days of the months from ``first`` to ``last`` (``YYYY-MM``)."""
    (y0, m0), (y1, m1) = (map(int, text.split("-")[:2]) for text in (first, last))
    months = (divmod(i, 12) for i in range(y0 * 12 + m0 - 1, y1 * 12 + m1))
    return [dt.date(y, m + 1, calendar.monthrange(y, m + 1)[1]) for y, m in months]


# What a day's vouchers are summed to.
SUMS = ("total_paise", "voucher_count", "rejects")


class PortfolioHistory(Portfolio):
    """The portfolio at each of several month ends.

    Its ``client_id`` is a struct of ``client`` and ``day``. Vouchers are summed per month of
    arrival and dealt to tasks by client (or client and party) before they are repeated for the
    month ends that see them, so what is shuffled doesn't grow with the number of month ends.
    """

    def __init__(self, books: Books, ends: list[dt.date]):
        super().__init__(books, OwnMonthEnd())
        self.ends = F.array(*map(F.lit, ends)) if ends else F.array().cast("array<date>")

    def _by_arrival(self, rows: DataFrame) -> DataFrame:
        """Rows keyed by client and UTC day of arrival, moved to the end of its month."""
        arrived = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
        return (rows.where(F.col("received_at").isNotNull())
                .withColumn("client_id", F.struct(F.col("client_id").alias("client"), F.last_day(arrived).alias("day"))))

    def _at_month_ends(self, rows: DataFrame) -> DataFrame:
        seen = F.filter(self.ends, lambda end: end >= F.col("client_id.day"))
        return (rows.withColumn("_end", F.explode(seen))
                .withColumn("client_id", F.struct("client_id.client", F.col("_end").alias("day"))).drop("_end"))

    @cached_property
    def known_clients(self) -> DataFrame:
        clients = super().known_clients.withColumn("_end", F.explode(self.ends))
        return clients.withColumn("client_id", F.struct(F.col("client_id").alias("client"), F.col("_end").alias("day"))
                                  ).drop("_end")

    @cached_property
    def arrivals(self) -> DataFrame:
        """Daily totals of the vouchers that arrived in each month."""
        return self.work.store(B.daily_party_totals(self._by_arrival(self.voucher_rows)))

    @cached_property
    def daily(self) -> DataFrame:
        return self._at_month_ends(self.arrivals)

    @cached_property
    def classified(self) -> DataFrame:
        return self._at_month_ends(self._by_arrival(super().classified))

    def _dealt(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Rows with the same keys in one task, before they are repeated for month ends.

        The number of tasks is given, as fewer would be made for rows that are still few.
        """
        return rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *keys)

    def _known_later(self, rows: DataFrame) -> DataFrame:
        """Rows by client and month of arrival (``seen``), for every month end ``day`` that knows them."""
        return rows.withColumn("day", F.explode(F.filter(self.ends, lambda end: end >= F.col("seen"))))

    @staticmethod
    def _keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("client_id", F.struct(F.col("client_id").alias("client"), "day")).drop("day")

    @cached_property
    def arrived(self) -> DataFrame:
        """The stored totals with the client and the end of the month of arrival in columns of their own."""
        return self.arrivals.withColumns({"seen": F.col("client_id.day"), "client_id": F.col("client_id.client")})

    @cached_property
    def day_totals(self) -> DataFrame:
        """Totals of all parties together."""
        return (self.arrived.groupBy("client_id", "seen", "voucher_type", "voucher_date")
                .agg(*(F.sum(c).cast(self.arrivals.schema[c].dataType).alias(c) for c in SUMS)))

    @cached_property
    def arrived_days(self) -> DataFrame:
        """A client's totals of all parties together, bounded by the calendar, are in one task."""
        return self._dealt(self.day_totals, "client_id")

    @cached_property
    def arrived_parties(self) -> DataFrame:
        return self._known_later(self._dealt(self.arrived.where(F.col("voucher_type").isin("Sales", "Purchase")).select(
            "client_id", "seen", "voucher_type", "party", "date", "total_paise", "voucher_count"), "client_id", "party"))

    @cached_property
    def sales_by_party(self) -> DataFrame:
        return self._keyed(B.sales_by_party(self.arrived_parties, ("day",)))

    @cached_property
    def purchases_by_party(self) -> DataFrame:
        return self._keyed(B.purchases_by_party(self.arrived_parties, ("day",)))

    @cached_property
    def monthly_summary(self) -> DataFrame:
        return self._keyed(B.monthly_summary(self._known_later(self.arrived_days), ("day",)))

    @cached_property
    def wide(self) -> DataFrame:
        return M.wide_inputs(
            self.known_clients,
            self._keyed(M.voucher_terms(self._known_later(self.arrived_days), OwnDay(), ("day",))),
            M.ledger_terms(self.classified),
            M.concentration_terms(self.sales_by_party, "rc"),
            M.concentration_terms(self.purchases_by_party, "pc"),
            M.sales_month_terms(self.monthly_summary),
        )


class PortfolioVersions(PortfolioHistory):
    """The portfolio at each of several month ends, as it was known at that and every later one.

    Its wide rows are keyed by ``client_id``, the reporting ``day`` and the month end ``seen`` at which the
    books were looked at. Balances, parties and months depend on the client and ``seen`` alone. The sums over a
    period are made once for each month end and month of arrival, and then added up over the arrivals.

    Rows are dealt to tasks by client (or client and party) before they are repeated for month ends, and stay
    there: what is shuffled grows with the books and not with the number of month ends squared.
    """

    @cached_property
    def arrived_days(self) -> DataFrame:
        """Every known client has an empty total at each month end, so that none is missing later."""
        totals = self.day_totals
        empty = (self.resolved.where("known").select("client_id", F.explode(self.ends).alias("seen"))
                 .select("*", *(F.lit(0).cast(totals.schema[c].dataType).alias(c) for c in SUMS)))
        return self._dealt(totals.unionByName(empty, allowMissingColumns=True), "client_id")

    def _voucher_terms(self) -> DataFrame:
        """The sums over vouchers of every client, ``day`` and ``seen``."""
        key = ["client_id", "day", "seen"]
        first_seen = F.get(F.filter(self.ends, lambda end: end >= F.col("seen")), 0)
        days = (self.arrived_days.withColumn("seen", first_seen).where("seen IS NOT NULL")
                .withColumn("day", F.explode(self.ends)).withColumn("seen", F.greatest("seen", "day")))
        terms = M.voucher_terms(days, OwnDay(), ("day", "seen"))
        so_far = Window.partitionBy("client_id", "day").orderBy("seen")
        combined = {"voucher_rejects": F.max("voucher_rejects").over(so_far),
                    "payment_month_mask": F.bit_or("payment_month_mask").over(so_far)}
        for name in set(terms.columns) - {*key, *combined}:
            too_large = F.max(F.col("voucher_rejects").isNotNull() & F.col(name).isNull()).over(so_far)
            combined[name] = F.when(~too_large, B.as_paise(F.sum(F.col(name).cast("decimal(28,0)")).over(so_far)))
        return terms.select(*key, *(column.alias(name) for name, column in combined.items()))

    @cached_property
    def wide(self) -> DataFrame:
        seen = M.with_terms(self.known_clients, M.ledger_terms(self.classified), M.concentration_terms(self.sales_by_party, "rc"),
                            M.concentration_terms(self.purchases_by_party, "pc"), M.sales_month_terms(self.monthly_summary))
        entry = F.struct("client_id.day", F.struct(*(c for c in seen.columns if c != "client_id")))
        by_client = (seen.select("client_id.client", entry.alias("entry")).repartition("client")
                     .groupBy(F.col("client").alias("client_id")).agg(F.map_from_entries(F.collect_list("entry")).alias("terms")))
        # Joined by client alone, the rows stay where they are.
        wide = self._voucher_terms().join(by_client, "client_id").withColumn("terms", F.col("terms")[F.col("seen")])
        return M.with_zeros(wide.select("*", "terms.*").drop("terms"))

    @cached_property
    def metrics(self) -> DataFrame:
        return M.with_metrics(self.wide, OwnDay())


def metric_versions(spark: SparkSession, root: str, first: str = "2024-01", last: str = "2026-12") -> DataFrame:
    """What each month end's metrics were known to be at that and every later month end.

    One row for each stretch of month ends with the same value; a failed client's metrics are unknown.
    """
    ends = month_ends(first, last)
    metrics = PortfolioVersions(Books(spark, root), ends).healthy_metrics
    # Versions are found while the metrics of a month end are still one row, and only then written one by one:
    # sorting every figure by itself would hold many times as much in a task.
    figures = metrics.select("client_id", "day", "seen", *(
        F.when(F.col(column).isNotNull(), F.struct(F.col(column)["value"].cast("double").alias("value"))).alias(column)
        for column in M.METRIC_COLUMNS.values()))
    in_turn = Window.partitionBy("client_id", "day").orderBy("seen")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_month = F.last_day(F.add_months(F.lag("seen").over(in_turn), 1)) == F.col("seen")
    marked = figures.withColumns({f"{column}_new": ~F.coalesce(
        next_month & F.lag(column).over(in_turn).eqNullSafe(F.col(column)), F.lit(False)) for column in M.METRIC_COLUMNS.values()})
    steps, versions = {}, []
    for code, column in M.METRIC_COLUMNS.items():
        first_known = F.col(column).isNotNull() & F.col(f"{column}_new")
        steps |= {f"{column}_revision": F.count(F.when(first_known, 1)).over(so_far).cast("int"),
                  f"{column}_first": F.last(F.when(first_known, F.struct("seen", f"{column}.value")), True).over(so_far),
                  f"{column}_ends": F.lead(f"{column}_new", 1, True).over(in_turn)}
        versions.append(F.when(F.col(column).isNotNull() & F.col(f"{column}_ends"), F.struct(
            F.lit(code).alias("metric_code"), F.col(f"{column}_revision").alias("revision"),
            F.col(f"{column}_first.seen").alias("known_from"), F.col(f"{column}_first.value").alias("value_numeric"))))
    known_to = F.when(F.col("seen") < F.lit(ends[-1]), F.last_day(F.add_months("seen", 1)))
    return (marked.withColumns(steps)
            .select("client_id", F.col("day").alias("period_end"), known_to.alias("known_to"),
                    F.inline(F.array_compact(F.array(*versions))))
            .select("client_id", "metric_code", "period_end", "revision", "known_from", "known_to", "value_numeric"))


def backfill_metrics(spark: SparkSession, root: str, first: str = "2024-01", last: str = "2026-12",
                     clients=None) -> DataFrame:
    """Every client's metrics at each month end, from the rows received by then.

    A month end's rows depend on nothing received later, so the history is comparable
    and can be extended month by month.
    """
    books = Books(spark, root)
    if clients is not None:
        books = books.of_clients(client_table(spark, clients))
    return PortfolioHistory(books, month_ends(first, last)).compute_metrics.select(
        "client_id.client", "metric_code", "period_start", "period_end", "value_numeric", "value_json", "unit"
    ).withColumnRenamed("client", "client_id")


def trend_alerts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Clients whose overdue share, cash conversion cycle or sales have been getting worse."""
    day = portfolio(spark, root, as_of=as_of).params.as_of + dt.timedelta(days=1)
    last = day.replace(day=1) - dt.timedelta(days=1)
    start = last.year * 12 + last.month - 1 - trends.MONTHS_BEFORE
    ends = month_ends(f"{start // 12}-{start % 12 + 1}", f"{last.year}-{last.month}")
    history = PortfolioHistory(Books(spark, root), ends).metrics
    return trends.trend_alerts(history.select("*", "client_id.*"), ends)


def peer_benchmarks(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Every client's metrics beside the percentiles of its vertical.

    The benchmark table (peer count and percentiles per vertical, metric and day) is written
    to ``out_dir``, a new location, by default under the session's work folder.
    """
    p = portfolio(spark, root, as_of=as_of)
    figures = (p.compute_metrics.where(F.col("value_numeric").isNotNull())
               .join(p.known_clients.select("client_id", "vertical"), "client_id")
               .select("client_id", *peers.PEERS, "value_numeric"))
    figures = write_new(figures, new_location(spark, "peer-figures"))
    below = peers.with_peers_below(write_new(peers.value_ranks(figures), new_location(spark, "peer-ranks")))
    benchmarks = write_new(peers.percentiles(below), out_dir or new_location(spark, "peer-benchmarks"))
    return peers.peer_benchmarks(figures, below, benchmarks)

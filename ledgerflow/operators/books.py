"""Normalised books: amounts in paise, parsed dates, classified ledgers and parties.

Every operator works on source rows already attached to their clients, so one client's
rows never meet another's and the same operators run over one client or all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import with_paise
from ledgerflow.functions.dates import month_text, parse_book_date, with_book_date
from ledgerflow.functions.text import strip_ws

CUSTOMER_TYPES = ("Sales", "Receipt", "Debit Note")
SUPPLIER_TYPES = ("Purchase", "Payment", "Credit Note")


def client_bridge(tenants: DataFrame, settings: DataFrame) -> DataFrame:
    """Tenants per client with the client's known flag (false for clients without a profile)."""
    per_client = settings.select("client_id", "known")
    return (tenants.join(per_client, "client_id", "left")
            .select("client_id", "tenant_id", F.coalesce("known", F.lit(False)).alias("known")))


# Most clients whose category maps are broadcast to a ledger join. A map holds a few dozen
# group names (one to two kB), so this keeps the broadcast near 30 MB.
BROADCAST_MAP_CLIENTS = 20_000


def with_category_maps(ledger_rows: DataFrame, settings: DataFrame, clients: int) -> DataFrame:
    """Ledger rows of known clients with their client's ledger category map.

    The maps are one row per client; they are broadcast when the measured client count
    ``clients`` is at most ``BROADCAST_MAP_CLIENTS``, and otherwise joined by client.
    """
    maps = settings.where(F.col("known")).select("client_id", "category_map")
    side = F.broadcast(maps) if clients <= BROADCAST_MAP_CLIENTS else maps
    return ledger_rows.where(F.col("known")).join(side, "client_id", "inner")


def parsed_vouchers(voucher_rows: DataFrame) -> DataFrame:
    """Attached voucher rows with ``amount_paise``, ``rejected`` and ``voucher_date``."""
    return with_book_date(with_paise(voucher_rows, "amount", "amount_paise", "rejected"), "date", "voucher_date")


def normalize_amounts(voucher_rows: DataFrame) -> DataFrame:
    """Voucher amount text in paise, with malformed text flagged as rejected."""
    rows = with_paise(voucher_rows.select("client_id", "id", "amount"), "amount", "amount_paise", "rejected")
    return rows.select("client_id", "id", "amount", "amount_paise", "rejected")


def amount_rejects(voucher_rows: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Quarantine list: one row per unreadable money text of vouchers and ledgers."""
    vouchers = voucher_rows.select(
        "client_id", F.lit("vouchers").alias("source"), F.col("id").alias("row_id"),
        F.lit("amount").alias("column_name"), F.col("amount").alias("raw"))
    ledgers = ledger_rows.select(
        "client_id", F.lit("ledgers").alias("source"), F.col("id").alias("row_id"),
        F.explode(F.array(
            F.struct(F.lit("opening_balance").alias("column_name"), F.col("opening_balance").alias("raw")),
            F.struct(F.lit("closing_balance").alias("column_name"), F.col("closing_balance").alias("raw")),
        )).alias("cell"))
    ledgers = ledgers.select("client_id", "source", "row_id", "cell.column_name", "cell.raw")
    both = with_paise(vouchers.unionByName(ledgers), "raw", "_paise", "_rejected")
    return both.where(F.col("_rejected")).drop("_paise", "_rejected")


def mart_vouchers(parsed: DataFrame) -> DataFrame:
    """Clean vouchers of known clients, without rejected amounts and without de-duplication."""
    return (parsed.where(F.col("known") & ~F.col("rejected"))
            .select("client_id", "id", "voucher_guid", "voucher_type", "voucher_number", "date",
                    "voucher_date", F.coalesce("party", F.lit("")).alias("party"),
                    F.coalesce("amount_paise", F.lit(0).cast("long")).alias("amount_paise"),
                    F.coalesce("narration", F.lit("")).alias("narration"), "company_guid"))


def classify_ledgers(ledger_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Standard category, bank and cash flags and paise balances of every ledger row.

    ``ledger_rows`` are attached rows of known clients carrying ``category_map``
    (``with_category_maps``); ``keep`` names columns of theirs to pass on.

    The category is the first that applies: the lower-cased ledger type in the client's
    category map, the lower-cased parent group there, a name containing "cash" but not
    "discount", a name containing "bank", else ``other``. Only one level of the group tree
    is looked at, so an unmapped "Bank Charges" ledger counts as a bank.
    """
    name = F.lower(F.col("name"))
    category = F.coalesce(
        F.try_element_at(F.col("category_map"), F.lower(F.col("ledger_type"))),
        F.try_element_at(F.col("category_map"), F.lower(F.col("parent"))),
        F.when(name.contains("cash") & ~name.contains("discount"), F.lit("cash")),
        F.when(name.contains("bank"), F.lit("bank")),
        F.lit("other"),
    )
    rows = with_paise(ledger_rows, "opening_balance", "opening_balance_paise", "_open_bad")
    rows = with_paise(rows, "closing_balance", "closing_balance_paise", "_close_bad")
    return (rows
            .select("client_id", F.col("id").alias("ledger_id"), "ledger_guid", "name",
                    F.col("parent").alias("source_parent"), F.col("ledger_type").alias("source_type_name"),
                    category.alias("standard_category"),
                    "opening_balance_paise", "closing_balance_paise",
                    (F.col("_open_bad") | F.col("_close_bad")).alias("balance_rejected"),
                    F.col("received_at"), *keep)
            .withColumns({"is_bank_account": F.col("standard_category") == "bank",
                          "is_cash_account": F.col("standard_category") == "cash"}))


CLASSIFIED_COLUMNS = ["client_id", "ledger_id", "ledger_guid", "name", "source_parent", "source_type_name",
                      "standard_category", "is_bank_account", "is_cash_account",
                      "opening_balance_paise", "closing_balance_paise"]


def mart_ledgers(classified: DataFrame) -> DataFrame:
    """Classified ledgers with null balances made zero, one row per ledger row."""
    return classified.select(
        "client_id", "ledger_id", "ledger_guid", "name", "standard_category", "is_bank_account",
        "is_cash_account",
        F.coalesce("opening_balance_paise", F.lit(0).cast("long")).alias("opening_balance_paise"),
        F.coalesce("closing_balance_paise", F.lit(0).cast("long")).alias("closing_balance_paise"))


# Holds the sum of any number of amounts.
TOTAL_TYPE = "decimal(38,0)"


def exact_sum(amount: Column | str) -> Column:
    """The sum of whole numbers as a decimal; ``as_paise`` turns it into a long."""
    return F.sum((F.col(amount) if isinstance(amount, str) else amount).cast("decimal(28,0)"))


def as_paise(total: Column) -> Column:
    """A total as a long, or null where it doesn't fit one."""
    return total.try_cast("long")


def daily_party_totals(voucher_rows: DataFrame) -> DataFrame:
    """Vouchers of known clients summed per client, voucher type, party and date text.

    This is the one pass over the voucher rows that every voucher aggregate downstream
    starts from (period terms, aging, party totals, monthly totals, party activity), so the
    book is read and its money text parsed once per plan. A null party counts as ``''``.
    ``total_paise`` (a decimal, which no sum exceeds) and ``voucher_count`` cover readable amounts
    only (a blank amount counts as 0); ``rejects`` counts unreadable ones; ``row_count`` counts all
    rows. The date text is parsed after grouping, once per group instead of once per row.
    """
    rows = with_paise(voucher_rows.where(F.col("known"))
                      .select("client_id", "voucher_type", "party", "date", "amount"),
                      "amount", "amount_paise", "rejected")
    totals = (rows.groupBy("client_id", "voucher_type", F.coalesce("party", F.lit("")).alias("party"), "date")
              .agg(F.coalesce(exact_sum("amount_paise"), F.lit(0)).cast(TOTAL_TYPE).alias("total_paise"),
                   F.count(F.when(~F.col("rejected"), F.lit(1))).alias("voucher_count"),
                   F.count(F.when(F.col("rejected"), F.lit(1))).alias("rejects"),
                   F.count(F.lit(1)).alias("row_count")))
    return with_book_date(totals, "date", "voucher_date")


def party_activity(daily: DataFrame) -> DataFrame:
    """Trading partners of known clients by stripped name, with voucher types and dates seen.

    Dates are the smallest and largest non-empty date texts, then parsed; an unreadable
    smallest text hides both dates. Rows with unreadable amounts count here too.
    """
    canonical = strip_ws(F.col("party"))
    rows = (daily.select("client_id", canonical.alias("canonical_name"), "voucher_type", "date")
            .where(F.col("canonical_name") != ""))
    grouped = rows.groupBy("client_id", "canonical_name").agg(
        F.sort_array(F.collect_set("voucher_type")).alias("types"),
        F.min(F.when(F.col("date") != "", F.col("date"))).alias("_first"),
        F.max(F.when(F.col("date") != "", F.col("date"))).alias("_last"),
    )
    first = parse_book_date(F.col("_first"))
    return grouped.select(
        "client_id", "canonical_name", "types", first.alias("first_seen_date"),
        F.when(first.isNotNull(), parse_book_date(F.col("_last"))).alias("last_seen_date"),
        F.array("canonical_name").alias("aliases"))


def party_roles(activity: DataFrame) -> DataFrame:
    """Customer, supplier, both or unknown from the voucher types a party appears in."""
    customer = F.arrays_overlap("types", F.array(*[F.lit(t) for t in CUSTOMER_TYPES]))
    supplier = F.arrays_overlap("types", F.array(*[F.lit(t) for t in SUPPLIER_TYPES]))
    role = (F.when(customer & supplier, "both").when(customer, "customer")
            .when(supplier, "supplier").otherwise("unknown"))
    return activity.select("client_id", "canonical_name", role.alias("party_type"),
                           "first_seen_date", "last_seen_date")


def party_id(client: str = "client_id", name: str = "canonical_name"):
    """Identifier fixed by client and canonical name, so a rerun finds the same party."""
    return F.sha2(F.to_json(F.struct(F.col(client).alias("c"), F.col(name).alias("n"))), 256)


def mart_parties(roles: DataFrame) -> DataFrame:
    """Party dimension with dates as ``YYYY-MM-DD`` text."""
    return roles.select("client_id", party_id().alias("party_id"), "canonical_name", "party_type",
                        F.date_format("first_seen_date", "yyyy-MM-dd").alias("first_seen_date"),
                        F.date_format("last_seen_date", "yyyy-MM-dd").alias("last_seen_date"))


def _by_party(daily: DataFrame, voucher_type: str, first: str, last: str, also: tuple[str, ...]) -> DataFrame:
    return (daily.where((F.col("voucher_type") == voucher_type) & (F.col("party") != "")
                        & (F.col("voucher_count") > 0))
            .groupBy("client_id", *also, "party")
            .agg(as_paise(exact_sum("total_paise")).alias("total_paise"), F.sum("voucher_count").alias("voucher_count"),
                 F.min("date").alias(first), F.max("date").alias(last)))


def sales_by_party(daily: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Lifetime sales per client and untrimmed party name; invalid dates count too.

    A total beyond the range of a long is null. ``also`` names further columns to group by.
    """
    return _by_party(daily, "Sales", "first_sale_date", "last_sale_date", also)


def purchases_by_party(daily: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Lifetime purchases per client and untrimmed supplier name."""
    return _by_party(daily, "Purchase", "first_purchase_date", "last_purchase_date", also)


def monthly_summary(daily: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Totals and counts per client, voucher type and calendar month with rows."""
    return (daily.where(F.col("voucher_date").isNotNull() & (F.col("voucher_count") > 0))
            .groupBy("client_id", *also, "voucher_type", month_text(F.col("voucher_date")).alias("month"))
            .agg(as_paise(exact_sum("total_paise")).alias("total_paise"), F.sum("voucher_count").alias("voucher_count")))

"""Turning job arguments into run parameters and a portfolio graph."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.params import DEFAULT_NOW, RunParams
from ledgerflow.plans.portfolio import Portfolio


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def as_time(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value).replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def run_params(as_of=None, now=None, run_id: str | None = None, force: bool = False) -> RunParams:
    """Run parameters from loose arguments (dates, datetimes or ISO text).

    Without ``now`` the clock is midnight UTC at the start of ``as_of``, or the library's
    default reporting clock when neither is given.
    """
    day = as_date(as_of)
    clock = as_time(now)
    if clock is None:
        clock = DEFAULT_NOW if day is None else dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return RunParams(now=clock, as_of=day, run_id=run_id, force=force)


def client_table(spark: SparkSession, clients) -> DataFrame:
    """Client ids as a table, from a DataFrame with ``client_id`` or a list of ids."""
    if isinstance(clients, DataFrame):
        return clients
    return spark.createDataFrame([(c,) for c in clients], "client_id string")


def portfolio(spark: SparkSession, root: str, as_of=None, now=None, run_id: str | None = None,
              force: bool = False, clients=None) -> Portfolio:
    """A new portfolio of a book folder as it is now, for the given run parameters.

    ``clients`` (a list of ids or a DataFrame with ``client_id``) limits it to those clients.

    A caller who asks for several results of the same books can keep the portfolio and read
    them from its properties; its settings and daily totals are then computed once.
    """
    whole = Portfolio.load(spark, root, run_params(as_of, now, run_id, force))
    return whole if clients is None else whole.only(client_table(spark, clients))

"""Alerts whose snooze has ended, on requests made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from conftest import write_books
from ledgerflow.schemas import SOURCE_SCHEMAS
from ledgerflow.streaming.snoozes import reopen_snoozed_alerts


def day(n: int) -> dt.datetime:
    return dt.datetime(2027, 1, n)


def alert(name, status, until=None):
    return (name, "c", "d", "warning", "t", "x", "{}", status, until, day(1), None, "r")


def ask(i, name, status, at, until=None, client="c"):
    body = {"status": status} | ({} if until is None else {"snoozed_until": until if isinstance(until, str) else f"{until:%Y-%m-%dT%H:%M:%SZ}"})
    return (f"q{i:02d}", client, "alert_status", name, json.dumps(body), at)


ALERTS = [alert("stored", "snoozed", day(5)), alert("endless", "snoozed"), alert("twice", "open"), alert("answered", None),
          alert("late", "resolved"), alert("future", "open"), alert("quiet", "acknowledged"), alert("foreign", "open")]
EARLY = [ask(1, "twice", "snoozed", day(2), day(4)), ask(2, "answered", "snoozed", day(2), day(6)),
         ask(3, "late", "snoozed", day(8), day(3)), ask(4, "future", "snoozed", day(2), day(25)),
         ask(5, "endless", "snoozed", day(3), "soon"), ask(6, "foreign", "snoozed", day(2), day(3), client="other")]
LATER = [ask(7, "twice", "snoozed", day(9), day(10)), ask(8, "answered", "resolved", day(6)),
         ask(9, "quiet", "snoozed", day(21), day(22)), EARLY[0]]
EXPECTED = {"stored": ("open", 1, day(5)), "endless": ("snoozed", 0, None), "twice": ("open", 2, day(10)),
            "answered": ("resolved", 0, None), "late": ("open", 1, day(8)), "future": ("snoozed", 0, None),
            "quiet": ("acknowledged", 0, None), "foreign": ("open", 0, None)}


def test_snoozes_end_once_whatever_the_order_of_arrival(spark, tmp_path):
    folder = write_books(spark, str(tmp_path / "books"), alerts=ALERTS)
    for first, second in ((EARLY, LATER), (LATER, EARLY)):
        landing, out = str(tmp_path / f"landing{first[0][0]}"), str(tmp_path / f"out{first[0][0]}")

        def run():
            rows = reopen_snoozed_alerts(spark, folder, out_dir=out, landing=landing).collect()
            return {r["alert_id"]: tuple(r)[2:] for r in rows}

        spark.createDataFrame(first, SOURCE_SCHEMAS["api_requests"]).write.parquet(landing)
        run()
        spark.createDataFrame(second, SOURCE_SCHEMAS["api_requests"]).write.mode("append").parquet(landing)
        assert run() == EXPECTED
        assert run() == EXPECTED

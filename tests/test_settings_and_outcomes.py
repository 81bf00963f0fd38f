"""Store schedules, delivery settings and outcome accounting."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from tillbook.operators import outcomes as oc
from tillbook.plans.accounting import upload_settings
from tillbook.sources.tables import SCHEMAS

SCHEDULES = [
    ("23:30", True, 23, 30, True),
    (" 23:30", True, 23, 30, True),
    ("7:30", False, 23, 30, True),
    ("23h30", False, 23, 30, True),
    ("", False, 23, 30, True),
    (None, False, 23, 30, True),
    ("25:00", True, 25, 0, False),
    ("00:00", True, 0, 0, True),
    ("12:00", True, 12, 0, True),
    ("23:59", True, 23, 59, True),
    ("23:60", True, 23, 60, False),
]


def _stores(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stores"])


def test_upload_settings(spark):
    # Made-up endpoints and keys.
    rows = [
        ("a", None, None, None, None, " https://x.invalid/u ", " k1 ", None, 30),
        ("b", None, None, None, None, "CHANGE_ME", "", "upload", 60),
        ("c", None, None, None, None, "   ", None, None, 60),
        ("d", None, None, None, None, None, "   ", None, 60),
    ]
    got = {r["device_id"]: r for r in upload_settings(_stores(spark, rows)).collect()}
    assert got["a"]["url_ok"] and got["a"]["url"] == "https://x.invalid/u" and got["a"]["sends_key"]
    assert got["a"]["field"] == "file" and got["a"]["error"] is None
    assert not got["b"]["url_ok"] and got["b"]["error"] == "[api] url is not configured"
    assert got["b"]["field"] == "upload" and not got["b"]["sends_key"]
    assert not got["c"]["url_ok"] and not got["d"]["url_ok"] and not got["d"]["sends_key"]


OUTCOMES = [
    ("r1", "t", "reconcile", date(2024, 3, 1), 7, None, None, 200, datetime(2024, 3, 2, 1)),
    ("r1", "t", "reconcile", date(2024, 2, 29), 7, None, None, 300, datetime(2024, 3, 2, 1, 1)),
    ("r1", "t", "reconcile", date(2024, 2, 28), 7, None, "boom", None, datetime(2024, 3, 2, 1, 2)),
    ("r1", "t", "reconcile", date(2024, 2, 27), None, "boom", None, None, datetime(2024, 3, 2, 1, 3)),
    ("r1", "t", "reconcile", date(2024, 2, 26), None, None, None, None, None),
    ("r1", "t", "reconcile", date(2024, 2, 26), None, None, None, None, None),
]


def test_classification_messages(spark):
    df = spark.createDataFrame(OUTCOMES, SCHEMAS["outcomes"])
    got = {r["business_date"]: (r["ok"], r["message"]) for r in oc.classify(df).collect()}
    assert got == {
        date(2024, 3, 1): (True, "2024-03-01: rows=7 upload=OK http=200"),
        date(2024, 2, 29): (False, "2024-02-29: rows=7 upload=FAILED http=300"),
        date(2024, 2, 28): (False, "2024-02-28: rows=7 upload=FAILED (boom)"),
        date(2024, 2, 27): (False, "2024-02-27: export FAILED (boom)"),
        date(2024, 2, 26): (False, None),
    }


def test_tally_and_report(spark):
    df = spark.createDataFrame(OUTCOMES, SCHEMAS["outcomes"])
    tally = oc.backfill_tally(df).first()
    assert (tally["ok_days"], tally["failed_days"], tally["all_ok"]) == (1, 4, False)
    report = oc.backfill_report(df).first()["report"]
    assert report.split("\n") == [
        "reconcile: ok=1 failed=4",
        "2024-03-01: rows=7 upload=OK http=200",
        "2024-02-29: rows=7 upload=FAILED http=300",
        "2024-02-28: rows=7 upload=FAILED (boom)",
        "2024-02-27: export FAILED (boom)",
        "2024-02-26: no result",
    ]


def test_last_runs(spark):
    stores = _stores(spark, [("t", None, None, None, None, None, None, None, 60), ("idle", None, None, None, None, None, None, None, 60)])
    df = spark.createDataFrame(
        OUTCOMES + [("d1", "t", "date", date(2024, 3, 5), 1, None, None, 200, datetime(2024, 3, 9))],
        SCHEMAS["outcomes"],
    )
    got = {r["device_id"]: (r["last_run"], r["last_time"]) for r in oc.last_runs(df, stores).collect()}
    assert got["t"] == ("reconcile @ 2024-03-02 01:03:00", datetime(2024, 3, 2, 1, 3))
    assert got["idle"] == ("never", None)
    sync = spark.createDataFrame(
        [("s1", "t", "sync", date(2024, 3, 3), 2, None, None, 500, datetime(2024, 3, 3, 10))], SCHEMAS["outcomes"]
    )
    got = {r["device_id"]: r["last_run"] for r in oc.last_runs(df.unionByName(sync), stores).collect()}
    assert got["t"] == "sync 2024-03-03: rows=2 upload=FAILED http=500"


def test_result_classes(spark):
    df = spark.createDataFrame(OUTCOMES, SCHEMAS["outcomes"])
    classes = [r[0] for r in oc.distinct_outcomes(df).select(oc.result_class()).orderBy(F.lit(1)).collect()]
    assert sorted(classes) == sorted(["http_ok", "http_failed", "upload_error", "export_failed", "no_result"])

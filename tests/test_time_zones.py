"""Sale times have no zone: no session or process zone may move them."""

from __future__ import annotations

import os
import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillbook.functions.timefmt import local_time, on_days, seconds_text, time_of_day, timestamp_text


@pytest.fixture(params=[(p, s) for p in ("UTC", "Europe/Paris") for s in ("UTC", "Europe/Paris")], ids="/".join)
def zones(request, spark):
    process, session = request.param
    before = os.environ.get("TZ")
    os.environ["TZ"] = process
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", session)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_days_and_texts_ignore_zones(spark, zones):
    times = ["2025-03-30 00:00:00", "2025-03-30 02:30:00", "2025-03-30 23:59:59.999999", "2025-03-31 00:00:00", "2025-03-29 23:59:59.5"]
    t = spark.createDataFrame([(x,) for x in times], "x string").select(F.col("x").cast("timestamp_ntz").alias("t"))
    rows = t.select(on_days("t", date(2025, 3, 30), date(2025, 3, 30)), time_of_day("t"), timestamp_text("t"), seconds_text("t"), F.col("t") == local_time(datetime(2025, 3, 30, 2, 30))).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False]
    assert [r[1] for r in rows] == ["0:00:00", "2:30:00", "23:59:59.999999", "0:00:00", "23:59:59.500000"]
    assert rows[4][2] == "2025-03-29 23:59:59.500000" and rows[1][3] == "2025-03-30 02:30:00"
    assert [r[4] for r in rows] == [False, True, False, False, False]


def test_day_filters_reach_the_scan(spark, sf001):
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet").where(on_days("date_creation", date(2025, 6, 14), date(2025, 6, 14)))
    plan = tickets._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date_creation,2025-06-14T00:00" in plan

"""Tickets and lines meet in tasks of a bounded size."""

from __future__ import annotations

from datetime import date

from fixtures import LINES, as_stores
from tillbook.operators import sales
from tillbook.operators.sales import STORE_KEY, sale_lines


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    t = as_stores(spark, ("a", "b"))
    expected = sorted(map(str, sale_lines(t["tickets"], t["ticket_lines"]).collect()))
    monkeypatch.setattr(sales, "LINES_PER_TASK", 2)
    joined = sale_lines(t["tickets"], t["ticket_lines"])
    assert joined.rdd.getNumPartitions() == len(LINES)
    assert sorted(map(str, joined.collect())) == expected
    # Neither side is dealt a second time for the join.
    plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2


def test_only_the_asked_store_days_meet_lines(spark):
    t = as_stores(spark, ("a", "b"))
    asked = spark.createDataFrame([("a", date(2024, 3, 1))], "device_id string, business_date date")
    everything = sale_lines(t["tickets"], t["ticket_lines"])
    chosen = sale_lines(t["tickets"], t["ticket_lines"], store_days=asked)
    assert chosen.count() == 7
    assert sorted(map(str, chosen.collect())) == sorted(map(str, everything.join(asked, list(STORE_KEY), "left_semi").select(*everything.columns).collect()))

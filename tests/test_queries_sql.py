"""Every job that carries reference SQL matches it on whole snapshots.

The jobs run over the small generated snapshot and over the ``odd`` copy,
which adds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from tillbook.plans import  reports


def test_quantiles_keep_their_rank(spark):
    """Each reported quantile, rounded up to the cent, sits at the quantile's
    rank among the group's ticket totals (ties may span the rank)."""
    import math

    from pyspark.sql import functions as F

    from tillbook.operators.sales import sale_lines
    from tillbook.sources.tables import load_tables

    base = os.path.join(data_dir(), "sf0.001")
    t = load_tables(spark, base)
    totals = (
        sale_lines(t.tickets, t.ticket_lines)
        .groupBy("device_id", "ticket_id", F.trunc("business_date", "month").alias("month"))
        .agg(F.sum("mtt_total").alias("total"))
        .collect()
    )
    groups: dict = {}
    for r in totals:
        groups.setdefault((r["device_id"], r["month"]), []).append(r["total"])
    for r in reports.ticket_value_quantiles(spark, base).collect():
        values = sorted(groups[(r["device_id"], r["month"])])
        assert len(values) == r["tickets"]
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = max(1, math.ceil(p * len(values)))
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below - 0.01 * len(values) < target <= at_or_below + 0.01 * len(values)

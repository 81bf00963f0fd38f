"""Refunds matched to their sales, against a plain search.

All rows are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal as D

from conftest import normalise
from tillbook.operators.sales import sale_lines
from tillbook.plans.refunds import match_refunds, refund_origins
from tillbook.sources.tables import load_tables

SCHEMA = "device_id string, ticket_id long, article_id long, quantite decimal(12,3), mtt_total decimal(18,4), sale_time timestamp_ntz"


def plain_search(rows):
    free = [r for r in rows if r[3] is not None and r[3] > 0 and r[4] > 0]
    for refund in sorted((r for r in rows if r[3] is not None and r[3] < 0 and r[4] < 0), key=lambda r: (r[5], r[1])):
        fits = [s for s in free if (s[0], s[2], s[3], s[4]) == (refund[0], refund[2], -refund[3], -refund[4]) and s[5] < refund[5]]
        sale = max(fits, key=lambda s: (s[5], s[1]), default=None)
        if sale:
            free.remove(sale)
        yield (refund[0], refund[1], refund[5], refund[2], refund[3], refund[4], sale and sale[1], sale and sale[5])


def test_refunds_equal_a_plain_search(spark):
    draw, start = random.Random(3), datetime(2025, 1, 1)
    # Nine rows in ten are of one item, which several slices share.
    rows = []
    for _ in range(1500):
        article, sign = (1 if draw.random() < 0.9 else draw.randint(2, 4)), draw.choice([1, 1, -1, -1, -1] if draw.random() < 0.5 else [1, 1, 1, -1])
        quantity = draw.choice([None, D(0), D(2)]) if draw.random() < 0.05 else D(1)
        rows.append(("a", draw.randint(1, 300), article, quantity and quantity * sign, D("2.5") * sign, start + timedelta(minutes=draw.randint(0, 600))))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = match_refunds(spark.createDataFrame(rows, SCHEMA).repartition(8)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert Counter(map(tuple, got)) == Counter(plain_search(rows))
    assert match_refunds(spark.createDataFrame([], SCHEMA)).count() == 0


def test_snapshot_with_odd_rows(spark, odd):
    t = load_tables(spark, odd)
    lines = sale_lines(t.tickets, t.ticket_lines).select("device_id", "ticket_id", "article_id", "quantite", "mtt_total", "sale_time").collect()
    assert normalise(refund_origins(spark, odd).collect()) == normalise(plain_search([tuple(r) for r in lines]))

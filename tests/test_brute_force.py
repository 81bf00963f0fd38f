"""Jobs without reference SQL, checked against plain-Python computations over
whole snapshots (including the odd copy with nulls and repeated rows)."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tillbook.plans import reports


def _rows(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def test_forecast_is_the_weighted_weekday_mean_since_the_first_sale(spark):
    base = os.path.join(data_dir(), "sf0.001")
    tickets = {(r["device_id"], r["id"]): r for r in _rows(base, "tickets")}
    stores = {r["device_id"]: r for r in _rows(base, "stores")}
    last = max(r["date_creation"].date() for r in tickets.values() if r["date_creation"] is not None)
    start = min(r["date_creation"].date() for r in tickets.values() if r["date_creation"] is not None)
    daily = defaultdict(Decimal)
    for line in _rows(base, "ticket_lines"):
        head = tickets.get((line["device_id"], line["mvm_caisse_id"]))
        if head is None or head["is_annule"] not in (None, 0) or line["is_annule"] not in (None, 0):
            continue
        if line["mtt_total"] is None or line["mtt_total"] == 0:
            continue
        settings = stores.get(line["device_id"], {})
        when = head["date_update"] if settings.get("date_col") == "date_update" else head["date_creation"]
        if when is None or not (start <= when.date() <= last):
            continue
        daily[(line["device_id"], when.date())] += line["mtt_total"].quantize(Decimal("0.01"), ROUND_HALF_UP)
    got = {(r["device_id"], r["forecast_date"]): r for r in reports.daily_sales_forecast(spark, base).collect()}
    assert len(got) == 14 * len(stores)
    for (device, day), row in got.items():
        sold = [d for store, d in daily if store == device]
        opened = min(sold) if sold else last + timedelta(days=1)
        same = [d for d in (last - timedelta(days=i) for i in range((last - opened).days + 1)) if d.weekday() == day.weekday()]
        weights = [0.5 ** ((last - d).days // 7 / 4) for d in same]
        mean = sum(float(daily.get((device, d), 0)) * w for d, w in zip(same, weights)) / (sum(weights) or 1)
        assert row["basis_days"] == len(same)
        assert abs(float(row["forecast_gross"]) - mean) <= 0.01
        assert row["horizon"] == (day - last).days


def test_top_articles_meet_their_bounds(spark):
    from collections import Counter

    base = os.path.join(data_dir(), "sf0.001")
    tickets = {(r["device_id"], r["id"]): r for r in _rows(base, "tickets")}
    counts = Counter()
    for line in _rows(base, "ticket_lines"):
        head = tickets.get((line["device_id"], line["mvm_caisse_id"]))
        if head is None or head["is_annule"] not in (None, 0) or line["is_annule"] not in (None, 0):
            continue
        if line["mtt_total"] is None or line["mtt_total"] == 0:
            continue
        counts[line["article_id"]] += 1
    total = sum(counts.values())
    got = {r["article_id"]: r["est_lines"] for r in reports.approx_top_articles(spark, base).collect()}
    assert len(got) <= 20
    heavy = {a for a, n in counts.items() if n >= 0.01 * total}
    assert heavy <= set(got) or len(got) == 20
    for article, estimate in got.items():
        assert abs(estimate - counts[article]) <= 0.001 * total
        assert counts[article] >= 0.005 * total

"""Article pairs against a plain count, over baskets made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tillbook.plans import baskets


def test_pairs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LARGE_BASKET", 4)
    draw = random.Random(1)
    tickets = {(d, t): set(draw.choices(range(12), [2**k for k in range(12)], k=draw.randint(1, 9))) for d in "ab" for t in range(60)}
    rows = [(*ticket, article) for ticket, articles in tickets.items() for article in articles]
    got = {(r["article_a"], r["article_b"]): r for r in baskets.frequent_pairs(spark.createDataFrame(rows, "device_id string, ticket_id long, article_id long"), 0.1).collect()}
    single = Counter(a for articles in tickets.values() for a in articles)
    pairs = Counter(p for articles in tickets.values() for p in combinations(sorted(articles), 2))
    assert {p: r["baskets"] for p, r in got.items()} == {p: n for p, n in pairs.items() if 10 * n >= len(tickets)}
    for (a, b), row in got.items():
        assert (row["baskets_a"], row["baskets_b"]) == (single[a], single[b])
        assert row["lift"] == pytest.approx(pairs[a, b] * len(tickets) / single[a] / single[b])
    assert baskets.frequent_pairs(spark.createDataFrame([], "device_id string, ticket_id long, article_id long"), 0.1).count() == 0

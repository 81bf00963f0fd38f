"""Sliced numbering and running maxima against brute force, with a hot group."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import types as T

from tillbook.operators.numbering import number_in_parts, number_rows, running_max_before


def test_number_rows_matches_sorting(spark):
    rnd = random.Random(7)
    rows = []
    # One group holds most rows, so a range sort must split it into slices.
    for i in range(3000):
        g = "hot" if i % 10 else f"g{i % 7}"
        rows.append((g, rnd.randint(0, 50), rnd.choice([None, "a", "b"]), i % 3))
    rows += rows[:40]  # exact copies tie on every column
    schema = T.StructType(
        [
            T.StructField("g", T.StringType()),
            T.StructField("k", T.IntegerType()),
            T.StructField("s", T.StringType()),
            T.StructField("v", T.IntegerType()),
        ]
    )
    df = spark.createDataFrame(rows, schema).repartition(16)
    out = number_rows(df, ["g"], ["k", "s", "v"]).collect()
    assert len(out) == len(rows)
    by_group: dict[str, list] = {}
    for r in out:
        by_group.setdefault(r["g"], []).append(r)
    for g, items in by_group.items():
        items.sort(key=lambda r: r["position"])
        assert [r["position"] for r in items] == list(range(1, len(items) + 1))
        keys = [(r["k"], r["s"] is not None, r["s"] or "", r["v"]) for r in items]
        assert keys == sorted(keys), g


def test_running_max_before(spark):
    rnd = random.Random(3)
    start = datetime(2025, 1, 1)
    rows = []
    for i in range(2000):
        g = "hot" if i % 5 else "cold"
        t = None if rnd.random() < 0.05 else start + timedelta(minutes=rnd.randint(0, 10000))
        rows.append((g, i, t))
    schema = T.StructType(
        [
            T.StructField("g", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("t", T.TimestampNTZType()),
        ]
    )
    df = spark.createDataFrame(rows, schema).repartition(12)
    got = {(r["g"], r["id"]): r["prior"] for r in running_max_before(df, ["g"], "id", "t", "prior").collect()}
    expected = {}
    best: dict[str, datetime | None] = {}
    for g, i, t in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(g, i)] = best.get(g)
        if t is not None and (best.get(g) is None or t > best[g]):
            best[g] = t
    assert got == expected


def test_hot_group_is_split_over_slices(spark):
    # Nine rows in ten belong to one group; numbering must not put it in one task.
    # Partition coalescing is switched off so that this small input behaves
    # like a large one, whose hot group fills many full-size partitions.
    from pyspark.sql import functions as F

    rows = [("hot" if i % 10 else "cold", i) for i in range(20000)]
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("k", T.IntegerType())])
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.createDataFrame(rows, schema).repartition(8)
        ordered = df.orderBy("g", "k").withColumn("p", F.spark_partition_id())
        assert ordered.where("g = 'hot'").select("p").distinct().count() > 1
        numbered = number_rows(df, ["g"], ["k"])
        hot = numbered.where("g = 'hot'").orderBy("position").select("k", "position").collect()
    finally:
        spark.conf.set(key, before)
    assert [r["k"] for r in hot] == [i for i in range(20000) if i % 10]
    assert [r["position"] for r in hot] == list(range(1, len(hot) + 1))


def test_numbers_in_parts_equal_numbers_in_groups(spark):
    # Most tickets belong to one store-day, which several slices share; lines repeat.
    draw = random.Random(5)
    tickets = [(t, "hot" if draw.random() < 0.8 else "cold", draw.randint(0, 50)) for t in range(400)]
    rows = [(*ticket, draw.choice([None, 1, 2, 3])) for ticket in tickets for _ in range(draw.randint(1, 5))]
    df = spark.createDataFrame(rows, "t long, g string, time int, i int").repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got, expected = number_in_parts(df, ["g"], ["t"], ["time", "t"], ["i"]), number_rows(df, ["g"], ["time", "t", "i"])
        assert sorted(map(str, got.select("g", "position", "t", "i").collect())) == sorted(map(str, expected.select("g", "position", "t", "i").collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

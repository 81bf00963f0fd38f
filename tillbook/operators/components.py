"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import pin


def _turned(links: DataFrame, larger: bool) -> DataFrame:
    """Each node tells its neighbours on one side (``larger`` than itself, or
    smaller) of the smallest node it knows, itself included."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    told = both.join(lowest, "a").where(F.col("b") > F.col("a") if larger else F.col("b") < F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        told = told.unionByName(lowest.select("a", F.col("m").alias("b")))
    return told.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node
    of the links ``a``, ``b`` (long, no nulls).  An empty table gives none.

    Two kinds of step alternate until nothing changes: neighbours larger than a
    node, then smaller ones, are linked to the smallest node it knows.  A node
    with very many links is only counted and joined, never gathered.
    """
    links = pin(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        # After both steps every node points to a smaller one; in the end, to the smallest.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = pin(_turned(_turned(links, True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

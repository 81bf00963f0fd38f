"""Near-duplicate embeddings through a forest of random-projection trees.

Every tree splits the vectors at the median of a random projection, again and
again.  Vectors near a split go to both sides, so close pairs are seldom parted
in one tree and hardly ever in all.  Within each leaf all pairs are compared
exactly; a pair counts in the first leaf that it shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.common import column
from tillbook.operators.components import components
from tillbook.session import pin

TREES = 5
#: Nodes of more vectors are split, unless two fifths of them lie near the split.
LEAF_SIZE = 1000
#: Largest leaf that one task compares at once; larger ones are compared in blocks.
BLOCK = 2000
#: Half the width of the overlap, in deviations of the projected distance of two
#: vectors that are just similar enough.
OVERLAP = 0.5


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors with their largest component between a half and one, so that no
    square overflows or vanishes.  Powers of two keep every digit."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0))
    return np.ldexp(vectors, -exponents[:, None])


def _leaves(distinct: DataFrame, count: int, dimensions: int, margin: float, leaf_size: int, trees: int, seed: int) -> DataFrame:
    """``id`` and ``leaf`` for every leaf of every tree that a vector falls in."""
    depth = max(0, math.ceil(math.log2(max(1, count / leaf_size)))) + 4
    directions = np.random.default_rng(seed).standard_normal((trees * depth, dimensions))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            vectors = _scaled(batch.column(1).flatten().to_numpy().reshape(n, dimensions).astype(np.float64))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            places = pa.array((vectors @ directions.T).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n * trees + 1, dtype=np.int32) * depth), places)
            yield pa.record_batch([
                pa.array(np.repeat(batch.column(0).to_numpy(), trees)), pa.array(np.tile(np.arange(trees, dtype=np.int64), n)), lists,
            ], ["id", "tree", "places"])

    rows = distinct.select("id", "vector").mapInArrow(project, "id long, tree long, places array<double>").withColumn("node", F.lit(1).cast("long"))
    done: DataFrame | None = None
    for level in range(depth + 1):
        rows = pin(rows, "forest")
        place = F.element_at("places", min(level, depth - 1) + 1)
        nodes = rows.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(place, [0.3, 0.5, 0.7], 2000).alias("q"))
        split = (F.col("n") > leaf_size) & (F.col("q")[2] - F.col("q")[0] > 2 * margin) & F.lit(level < depth)
        nodes = pin(nodes.select("tree", "node", F.when(split, F.col("q")[1]).alias("cut")), "nodes")
        placed = rows.join(nodes, ["tree", "node"])
        final = placed.where("cut is null").select("id", (F.col("node") * trees + F.col("tree")).alias("leaf"))
        done = final if done is None else done.unionByName(final)
        if nodes.where("cut is not null").isEmpty():
            return done
        below, above = F.when(place <= F.col("cut") + margin, F.col("node") * 2), F.when(place >= F.col("cut") - margin, F.col("node") * 2 + 1)
        rows = placed.where("cut is not null").select("id", "tree", "places", F.explode(F.array_compact(F.array(below, above))).alias("node"))
    return done


def _compare(similarity: float):
    """Links within a leaf, or between two blocks of it: for each vector how many
    others it links with, copies counted, and the smallest vector it reaches here."""

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, part = (table[name].to_numpy() for name in ("id", "copies", "part"))
        leaf, n = table["leaf"][0].as_py(), len(ids)
        vectors = _scaled(table["vector"].combine_chunks().flatten().to_numpy().reshape(n, -1).astype(np.float64))
        norms = np.linalg.norm(vectors, axis=1)
        near = (vectors @ vectors.T) / (norms[:, None] * norms[None, :]) >= similarity
        np.fill_diagonal(near, False)
        if table["first"][0].as_py() != table["second"][0].as_py():
            near &= part[:, None] != part[None, :]
        busy = np.flatnonzero(near.any(axis=1))
        near, ids, copies = near[np.ix_(busy, busy)], ids[busy], copies[busy]
        lists = table["leaves"].combine_chunks().take(pa.array(busy))
        owner = np.repeat(np.arange(len(busy)), np.diff(lists.offsets.to_numpy()))
        shared, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        earlier = np.zeros((len(busy), len(shared)), np.float32)
        earlier[owner, at] = shared[at] < leaf
        near &= (earlier @ earlier.T) == 0
        order = np.argsort(ids)
        lowest = np.empty(len(busy), np.int64)
        lowest[order] = np.arange(len(busy))
        while True:  # the smallest reachable place, in rounds over all vectors
            least = np.minimum(lowest, np.where(near, lowest[None, :], len(busy)).min(axis=1, initial=len(busy)))
            if (least == lowest).all():
                break
            lowest = least
        found = near @ copies.astype(np.float64)
        kept = found > 0
        return pa.table({"id": pa.array(ids[kept]), "links": pa.array(found[kept].astype(np.int64)), "root": pa.array(ids[order][lowest][kept] if len(busy) else ids)})

    return compare


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.95,
                  leaf_size: int = LEAF_SIZE, trees: int = TREES, seed: int = 7) -> DataFrame:
    """Per vector ``id_col``, ``n_links`` (others at ``similarity`` or more by cosine),
    ``component_id`` (the smallest id it reaches) and ``kept`` (it is that id).

    Ids are whole numbers.  Null and zero vectors, those with null or non-finite
    components, and those of another length than most link with nothing.
    Equal vectors always link, also where rows repeat an id; other columns are
    left out.
    """
    own = column(vectors, vector_col).cast("array<double>")
    finite = F.forall(own, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(own, lambda x: x != 0)
    rows = vectors.select(column(vectors, id_col).cast("long").alias("id"), F.when(finite, own).alias("vector"))
    sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = sizes["size"] if sizes else 0
    rows = rows.withColumn("vector", F.when(F.size("vector") == dimensions, F.col("vector")))
    distinct = pin(rows.where("vector is not null and id is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    if dimensions:
        margin = OVERLAP * math.sqrt(2 * (1 - similarity) / dimensions)
        leaves = pin(_leaves(distinct, sizes["count"], dimensions, margin, leaf_size, trees, seed).distinct(), "leaves")
        blocks = leaves.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        placed = distinct.join(leaves.groupBy("id").agg(F.collect_set("leaf").alias("leaves")), "id")
        part = F.pmod(F.xxhash64("id"), F.col("blocks"))
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        dealt = (
            leaves.join(blocks, "leaf").withColumn("part", part).withColumn("other", others)
            .select("leaf", "id", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
            .join(placed, "id")
        )
        found = pin(dealt.groupBy("leaf", "first", "second").applyInArrow(_compare(similarity), "id long, links long, root long"), "vector-links")
    else:
        found = vectors.sparkSession.createDataFrame([], "id long, links long, root long")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("id"), "component")
    classes = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )

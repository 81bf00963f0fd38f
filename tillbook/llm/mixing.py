"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all document rates between 0
and MAX_COPIES that meet the targets, the one nearest to taking every document
once (least bounded relative entropy) is an exponential tilt of document size:
the odds of a rate are ``exp(tilt * size)``.  The tilts solve a convex dual
problem, one Newton iteration at a time, over counts of documents by source and
size.  Rates are then rounded into whole copies so that the rounding errors of
neighbouring sizes cancel.

Everything is DataFrame operations.  Wide rows are never sorted or grouped:
they look up what their source and size get.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.common import column, free_name
from tillbook.operators.numbering import number_rows
from tillbook.session import pin

MAX_COPIES = 2
#: Newton iterations between two looks at the remaining error, and looks at most.
STEPS, LOOKS = 8, 12
#: Relative error of a source's words at which the dual counts as solved.
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds MAX_COPIES times its source's
    size; what that cuts off is shared out among the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = number_rows(totals, [], [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (1 + (F.col("rank") - 1) % len(weights)).cast("int"))
    ranked = pin(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(MAX_COPIES)).alias("most")), "sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    # Words for each unit of weight; it only rises, and stops once no other source is cut.
    level = -1.0
    while True:
        full = F.lit(level) * F.col("weight") >= F.col("most")
        row = ranked.agg(F.sum(F.when(full, F.col("most"))).alias("fixed"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        risen = (share * total - (row["fixed"] or 0.0)) / row["open"] if row["open"] else level
        if risen <= level + 1e-9 * abs(level):
            break
        level = risen
    return ranked.select("source", "source_size", F.least(F.col("most"), F.lit(max(level, 0.0)) * F.col("weight")).alias("target"))


def _key(source: Column) -> Column:
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def copies_by_size(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each ``key`` (source) and ``size``: ``n`` documents and the ``copies``
    that all of them get together.

    Groups are a source's distinct sizes, never more than its longest text has
    words, however many documents it has.
    """
    own = Window.partitionBy("key")
    counts = (
        sizes.groupBy(_key(F.col("source")).alias("key"), "size").agg(F.count(F.lit(1)).alias("n"))
        .join(targets.select(_key(F.col("source")).alias("key"), "source_size", "target"), "key")
        .withColumn("x", F.col("size") * F.sum("n").over(own) / F.greatest("source_size", F.lit(1)))
        .withColumn("tilt", F.lit(0.0))
    )
    open_target = F.col("target") < MAX_COPIES * F.col("source_size") * (1 - TOLERANCE)
    odds = 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * F.col("x")))))
    rate = F.when(open_target, MAX_COPIES * odds).otherwise(F.lit(float(MAX_COPIES)))
    words = F.sum(F.col("n") * F.col("size") * rate).over(own)
    slope = F.sum(F.col("n") * F.col("size") * F.col("x") * MAX_COPIES * odds * (1 - odds)).over(own)
    for _ in range(LOOKS):
        for _ in range(STEPS):
            # The dual is convex on either side of 0, so steps from 0 never overshoot.
            counts = counts.withColumn("tilt", F.when(open_target & (slope > 0), F.col("tilt") - (words - F.col("target")) / slope).otherwise(F.col("tilt")))
        counts = pin(counts, "tilts")
        off = counts.select((F.abs(words - F.col("target")) / F.greatest("target", F.lit(1.0))).alias("off")).agg(F.max("off")).first()[0]
        if (off or 0.0) <= TOLERANCE * 10:
            break
    # Running totals by falling size: what one size gets too much the next gets less.
    falling = own.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.round(F.sum(F.col("n") * rate).over(falling))
    counts = counts.withColumn("_upto", running)
    before = F.coalesce(F.lag("_upto").over(own.orderBy(F.col("size").desc())), F.lit(0.0))
    counts = counts.withColumn("copies", F.least(F.greatest(F.col("_upto") - before, F.lit(0.0)), F.col("n") * float(MAX_COPIES)).cast("bigint"))
    for _ in range(4):
        # The words still missing (or too many) come from the largest sizes that fit in them.
        missing = F.col("target") - F.sum(F.col("size") * F.col("copies")).over(own)
        counts = counts.withColumn("_missing", missing)
        room = F.when(F.col("_missing") > 0, F.col("n") * MAX_COPIES - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("_missing"))
        counts = counts.withColumn("_room", F.when(fits, room).otherwise(F.lit(0)))
        earlier = F.sum(F.col("_room") * F.col("size")).over(falling) - F.col("_room") * F.col("size")
        counts = counts.withColumn("_earlier", earlier)
        more = F.least(F.col("_room"), F.floor(F.greatest(F.abs("_missing") - F.col("_earlier"), F.lit(0.0)) / F.greatest("size", F.lit(1))))
        counts = counts.withColumn("copies", F.col("copies") + F.when(F.col("_missing") > 0, more).otherwise(-more))
    return pin(counts.select("key", "size", "n", "copies", "source_size", "target"), "copies")


def with_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``copies`` (0 to MAX_COPIES).

    Documents of one source and size share their copies; who gets one more is
    decided by a hash of the id, so reruns agree.  Rows that repeat an id are
    taken alike.  Null and empty texts have size 0 and may be dropped or
    doubled without changing the mix.  An empty table gives an empty result.
    Columns of ``documents`` that have a new column's name are replaced.
    """
    new = ("size", "source_size", "target", "copies")
    row = free_name(documents, "_row")
    kept = [column(documents, c) for c in documents.columns if c.lower() not in new]
    order = F.struct(F.xxhash64(column(documents, id_col).cast("string")).alias("hash"), column(documents, id_col).cast("string").alias("id"))
    wide = documents.select(
        F.struct(*kept).alias(row), _key(column(documents, source_col)).alias("key"),
        word_count(column(documents, text_col)).alias("size"), order.alias("turn"),
    )
    sizes = pin(documents.select(column(documents, source_col).cast("string").alias("source"), word_count(column(documents, text_col)).alias("size"), order.alias("turn")), "sizes")
    shares = copies_by_size(sizes, source_targets(sizes, weights, share))
    # The last document, in the order of hashes, that gets one copy more than the rest.
    extra = F.col("copies") % F.col("n")
    last = shares.where(extra > 0).select("key", "size", extra.alias("extra"))
    numbered = number_rows(sizes.select(_key(F.col("source")).alias("key"), "size", "turn"), ["key", "size"], ["turn"], "place")
    last = numbered.join(last, ["key", "size"]).where(F.col("place") == F.col("extra")).select("key", "size", F.col("turn").alias("last"))
    shares = pin(shares.join(last, ["key", "size"], "left"), "shares")
    each = F.floor(F.col("copies") / F.col("n")) + F.when(F.col("turn") <= F.col("last"), 1).otherwise(0)
    return wide.join(shares, ["key", "size"]).select(f"{row}.*", "size", "source_size", "target", each.cast("int").alias("copies"))


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`with_copies` takes it."""
    row = free_name(documents, "_document")
    whole = documents.select(F.struct(*(column(documents, c) for c in documents.columns)).alias(row), *(column(documents, c).alias(c) for c in dict.fromkeys(
        (options.get("id_col", "doc_id"), options.get("text_col", "text"), options.get("source_col", "source")))))
    taken = with_copies(whole, **options).where("copies > 0")
    return taken.select(f"{row}", F.explode(F.sequence(F.lit(1), "copies"))).select(f"{row}.*")

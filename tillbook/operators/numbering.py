"""Row numbering within groups that stays parallel for hot groups.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to one
task.  One store may hold a large share of all lines, so its store-days are
the slowest tasks of an export.  ``number_rows`` numbers rows instead with a
global range sort, which splits a large group over many partitions, and a
per-partition offset table:

1. ``orderBy(group, order)`` range-partitions by the full sort key, so a hot
   group spans several partitions, each holding a contiguous slice.
2. Each row is tagged with its partition id and a partition-local row id.
   The tagged rows are written once under ``spark.checkpoint.dir`` and read
   back (``pin``), so the tags are fixed: a re-run after a lost executor reads
   the same tags.
3. Counting rows per (group, partition) gives a table of at most
   ``groups + partitions`` rows; a running sum over it gives each slice's
   offset, which is joined back on ``(group, partition)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import pin


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in the given order.

    Rows tying on every order column must be interchangeable (exact copies);
    they then receive consecutive numbers in some order.
    """
    groups = [F.col(c) for c in group_cols]
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]
    # A range sort samples its input before it sorts: stored rows are computed once.
    tagged = pin(
        pin(df, "unnumbered").orderBy(*groups, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id()),
        "numbered",
    )
    slices = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(slices.drop("_n"), [*group_cols, "_part"], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_rid", "_first", "_offset")
    )


def number_in_parts(
    df: DataFrame,
    group_cols: Sequence[str],
    part_cols: Sequence[str],
    part_order: Sequence[str],
    order_cols: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """``number_rows`` for rows that come in small parts, such as the lines of tickets.

    A part has one value in each group column and in each column of
    ``part_order``, by which the parts of a group follow each other.  Only the
    parts' sizes are sorted and added up; rows are numbered within their part and
    stay where a join by ``part_cols`` has put them.  ``df`` is computed twice, the
    first time with these few columns.
    """
    given = [c for c in dict.fromkeys([*group_cols, *part_order]) if c not in part_cols]
    sizes = df.groupBy(*part_cols).agg(*[F.min(c).alias(c) for c in given], F.count(F.lit(1)).alias("_n"))
    parts = pin(
        pin(sizes, "part-sizes").orderBy(*group_cols, *part_order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id()),
        "parts",
    )
    slices = parts.groupBy(*group_cols, "_part").agg(F.sum("_n").alias("_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    inside = Window.partitionBy(*group_cols, "_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce("_inside", F.lit(0))
    starts = parts.withColumn("_inside", F.sum("_n").over(inside)).join(slices, [*group_cols, "_part"]).select(*part_cols, before.alias("_before"))
    own = F.row_number().over(Window.partitionBy(*part_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]))
    return (
        df.withColumn("_own", own)
        .join(starts.hint("merge"), list(part_cols))
        .withColumn(name, (F.col("_before") + F.col("_own")).cast("bigint"))
        .drop("_own", "_before")
    )


def running_max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: str | Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add ``name`` = max of ``value_col`` over the rows sorted before this
    one within its group; null values are ignored, null when there is none.

    Rows tying on every order column are taken in some order, so the order
    columns should be unique within a group unless ties cannot matter.
    Same slicing as ``number_rows``: a global range sort splits a hot group
    into slices; each slice takes a running max inside itself and the max of
    all earlier slices from a small per-slice table.
    """
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    tagged = pin(
        df.orderBy(*[F.col(c) for c in group_cols], *[F.col(c) for c in order]).withColumn(
            "_part", F.spark_partition_id()
        ),
        "sliced",
    )
    slices = tagged.groupBy(*group_cols, "_part").agg(F.max(value_col).alias("_slice_max"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_carried", F.max("_slice_max").over(earlier)).drop("_slice_max")
    inside = (
        Window.partitionBy(*group_cols, "_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        tagged.withColumn("_local", F.max(value_col).over(inside))
        .join(slices, [*group_cols, "_part"], "inner")
        .withColumn(name, F.greatest("_local", "_carried"))
        .drop("_part", "_local", "_carried")
    )

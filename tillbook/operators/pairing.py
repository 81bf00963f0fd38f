"""Later rows take back the latest earlier row that is still free.

Within a group, rows that open (sales) and rows that close (refunds) nest like
brackets: a closing row takes the latest opening row before it that no other has
taken.  The depth of open rows is a running sum that never falls below zero, and
a closing row's partner is the row before it at its own depth.

A group may hold a large share of all rows, so its running sum isn't computed in
one task: a global sort cuts it into slices, and each slice starts from the sum
and the lowest point of the slices before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import pin


def take_latest(rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], opens: str, value: Column) -> DataFrame:
    """The closing rows (``opens`` false) with ``taken``, the ``value`` of the opening
    row that each takes; null where none was free.

    Rows are taken in ascending order of ``order_cols``; those that tie in all of
    them must be interchangeable.  Group columns aren't null.
    """
    names = rows.columns
    place = {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    # A range sort samples its input before it sorts: stored rows are computed once.
    rows = pin(pin(rows, "unpaired").orderBy(*group_cols, *order_cols).withColumns(place), "brackets")
    so_far = Window.partitionBy(*group_cols, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_sum", F.sum(F.when(F.col(opens), 1).otherwise(-1)).over(so_far)).withColumn("_low", F.min("_sum").over(so_far))
    slices = rows.groupBy(*group_cols, "_part").agg(F.max_by("_sum", "_row").alias("_total"), F.min("_sum").alias("_lowest"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    slices = slices.select(*group_cols, "_part", "_start", F.min(F.col("_start") + F.col("_lowest")).over(earlier).alias("_floor"))
    # Below zero, the lowest sum so far counts the closing rows that found nothing.
    floor = F.least(F.lit(0), "_floor", F.col("_start") + F.col("_low"))
    depth = F.col("_start") + F.col("_sum") - floor + F.when(F.col(opens), 0).otherwise(1)
    rows = rows.join(slices, [*group_cols, "_part"]).withColumn("_depth", depth).withColumn("_value", F.when(F.col(opens), value))
    before = F.lag("_value").over(Window.partitionBy(*group_cols, "_depth").orderBy("_row"))
    return rows.withColumn("taken", before).where(~F.col(opens)).select(*names, "taken")

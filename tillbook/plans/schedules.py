"""What nightly exports miss because it is sold after they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import money, schedule as sched
from tillbook.operators.sales import sale_lines
from tillbook.plans import sql_fragments as q
from tillbook.plans.accounting import STORE_SCHEDULE_PARSE_SQL
from tillbook.settings import DEFAULT_SCHEDULE_HOUR, DEFAULT_SCHEDULE_MINUTE
from tillbook.sources.tables import load_tables


def sales_missed_by_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Per store its export time, all exportable lines, and those that the nightly
    export never contains, with their amounts and days.

    A run at noon or later exports its own day, so it misses what is sold after
    it; an earlier run exports the whole day before.  A schedule that never fires
    misses everything.  Lines are added up by store, day and minute first, so the
    settings meet only these sums.
    """
    t = load_tables(spark, base)
    minute = (F.hour("sale_time") * 60 + F.minute("sale_time")).alias("minute")
    sums = sale_lines(t.tickets, t.ticket_lines, stores=t.stores).groupBy("device_id", "business_date", minute).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money.gross("mtt_total")).alias("ttc")
    )
    times = t.stores.select("device_id", sched.schedule_hour("schedule").alias("h"), sched.schedule_minute("schedule").alias("m"))
    hour, at = F.coalesce("h", F.lit(DEFAULT_SCHEDULE_HOUR)), F.coalesce("m", F.lit(DEFAULT_SCHEDULE_MINUTE))
    timed = sums.join(times, "device_id", "left").withColumn("sched_hour", hour).withColumn("sched_minute", at)
    run = F.col("sched_hour") * 60 + F.col("sched_minute")
    missed = ~sched.schedule_fires(F.col("sched_hour"), F.col("sched_minute")) | (F.col("sched_hour") >= 12) & (F.col("minute") >= run)
    days = timed.withColumn("missed", missed).groupBy("device_id", "sched_hour", "sched_minute", "business_date").agg(
        F.sum("lines").alias("lines"), F.sum("ttc").alias("ttc"),
        F.sum(F.when(F.col("missed"), F.col("lines"))).alias("missed_lines"), F.sum(F.when(F.col("missed"), F.col("ttc"))).alias("missed_ttc"),
    )
    zero = F.lit(0)
    return days.groupBy("device_id", "sched_hour", "sched_minute").agg(
        F.sum("lines").alias("lines"), F.sum("ttc").cast("decimal(30,2)").alias("total_ttc"),
        F.coalesce(F.sum("missed_lines"), zero).alias("missed_lines"),
        F.coalesce(F.sum("missed_ttc"), zero).cast("decimal(30,2)").alias("missed_ttc"), F.count("missed_lines").alias("missed_days"),
    )


SALES_MISSED_BY_SCHEDULE_SQL = f"""
WITH p AS ({STORE_SCHEDULE_PARSE_SQL}),
s AS (SELECT l.device_id, business_date, {q.gross()} AS ttc, coalesce(sched_hour, {DEFAULT_SCHEDULE_HOUR}) AS sched_hour,
             coalesce(sched_minute, {DEFAULT_SCHEDULE_MINUTE}) AS sched_minute, coalesce(fires, true) AS fires,
             hour(sale_time) * 60 + minute(sale_time) AS rung_at
      FROM ({q.sale_lines(per_store=True)}) l LEFT JOIN p USING (device_id)),
m AS (SELECT *, NOT fires OR (sched_hour >= 12 AND rung_at >= sched_hour * 60 + sched_minute) AS missed FROM s)
SELECT device_id, sched_hour, sched_minute, count(*) AS lines, sum(ttc) AS total_ttc, count(*) FILTER (missed) AS missed_lines,
       coalesce(sum(ttc) FILTER (missed), 0) AS missed_ttc, count(DISTINCT business_date) FILTER (missed) AS missed_days
FROM m GROUP BY ALL
"""

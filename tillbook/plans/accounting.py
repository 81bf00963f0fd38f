"""Delivery accounting over the outcome log and store settings.

These jobs answer the operational questions around exports: did each attempt
deliver, how did each backfill run go, which store-days still lack a good
delivery, which delivered days went stale because tickets changed later, and
whether store settings are usable at all.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import schedule as sched
from tillbook.functions.timefmt import as_date
from tillbook.operators import outcomes as oc
from tillbook.operators.sales import STORE_KEY, sale_lines
from tillbook.plans import sql_fragments as q
from tillbook.plans.defaults import FIRST_DAY_SQL, LATEST_DAY_SQL, sale_day_span
from tillbook.settings import DEFAULT_UPLOAD_FIELD, UNSET_URL_PLACEHOLDER, URL_NOT_CONFIGURED
from tillbook.sources.tables import load_tables

# Reference SQL: distinct outcome rows with ``ok`` and ``message``.
CLASSIFIED_OUTCOMES_SQL = """
SELECT *,
  coalesce(export_error IS NULL AND upload_error IS NULL AND row_count IS NOT NULL
           AND http_status BETWEEN 200 AND 299, false) AS ok,
  CASE
    WHEN export_error IS NOT NULL THEN strftime(business_date, '%Y-%m-%d') || ': export FAILED (' || export_error || ')'
    WHEN upload_error IS NOT NULL THEN strftime(business_date, '%Y-%m-%d') || ': rows=' || CAST(row_count AS VARCHAR)
         || ' upload=FAILED (' || upload_error || ')'
    WHEN http_status IS NOT NULL THEN strftime(business_date, '%Y-%m-%d') || ': rows=' || CAST(row_count AS VARCHAR)
         || CASE WHEN http_status BETWEEN 200 AND 299 THEN ' upload=OK http=' ELSE ' upload=FAILED http=' END
         || CAST(http_status AS VARCHAR)
  END AS message
FROM (SELECT DISTINCT * FROM outcomes)
"""


def outcome_classification(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct export attempt as delivered or failed, with its one-line
    result message."""
    o = oc.classify(load_tables(spark, base).outcomes)
    return o.select("request_id", "business_date", "device_id", "kind", "ok", "message")


OUTCOME_CLASSIFICATION_SQL = f"""
SELECT request_id, business_date, device_id, kind, ok, message FROM ({CLASSIFIED_OUTCOMES_SQL})
"""


def backfill_tally(spark: SparkSession, base: str) -> DataFrame:
    """Per backfill run: days delivered, days failed, overall success."""
    return oc.backfill_tally(load_tables(spark, base).outcomes).select(
        "request_id", "device_id", "ok_days", "failed_days", "all_ok"
    )


BACKFILL_TALLY_SQL = f"""
SELECT request_id, min(device_id) AS device_id, count(*) FILTER (WHERE ok) AS ok_days,
       count(*) FILTER (WHERE NOT ok) AS failed_days, count(*) FILTER (WHERE NOT ok) = 0 AS all_ok
FROM ({CLASSIFIED_OUTCOMES_SQL}) WHERE kind = 'reconcile' GROUP BY request_id
"""


def backfill_report(spark: SparkSession, base: str) -> DataFrame:
    """Per backfill run: the tally line, then each day's result, newest first."""
    return oc.backfill_report(load_tables(spark, base).outcomes)


BACKFILL_REPORT_SQL = f"""
SELECT request_id, min(device_id) AS device_id,
       'reconcile: ok=' || CAST(count(*) FILTER (WHERE ok) AS VARCHAR) || ' failed='
       || CAST(count(*) FILTER (WHERE NOT ok) AS VARCHAR) || chr(10)
       || string_agg(coalesce(message, strftime(business_date, '%Y-%m-%d') || ': no result'), chr(10)
                     ORDER BY business_date DESC) AS report
FROM ({CLASSIFIED_OUTCOMES_SQL}) WHERE kind = 'reconcile' GROUP BY request_id
"""


def delivery_failure_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per store and run kind: attempts by result class."""
    o = oc.distinct_outcomes(load_tables(spark, base).outcomes).withColumn("cls", oc.result_class())
    classes = ("export_failed", "upload_error", "http_ok", "http_failed", "no_result")
    return o.groupBy("device_id", "kind").agg(
        F.count(F.lit(1)).alias("attempts"), *[F.count_if(F.col("cls") == c).alias(c) for c in classes]
    )


DELIVERY_FAILURE_SUMMARY_SQL = """
WITH o AS (
  SELECT *, CASE WHEN export_error IS NOT NULL THEN 'export_failed'
                 WHEN upload_error IS NOT NULL THEN 'upload_error'
                 WHEN http_status BETWEEN 200 AND 299 THEN 'http_ok'
                 WHEN http_status IS NOT NULL THEN 'http_failed'
                 ELSE 'no_result' END AS cls
  FROM (SELECT DISTINCT * FROM outcomes)
)
SELECT device_id, kind, count(*) AS attempts,
       count(*) FILTER (WHERE cls = 'export_failed') AS export_failed,
       count(*) FILTER (WHERE cls = 'upload_error') AS upload_error,
       count(*) FILTER (WHERE cls = 'http_ok') AS http_ok,
       count(*) FILTER (WHERE cls = 'http_failed') AS http_failed,
       count(*) FILTER (WHERE cls = 'no_result') AS no_result
FROM o GROUP BY device_id, kind
"""


def missing_days(
    tickets: DataFrame, lines: DataFrame, outcomes: DataFrame, first_day: date | str, last_day: date | str
) -> DataFrame:
    """Store-days of a window with sales but no successful delivery."""
    sales = (
        sale_lines(tickets, lines, first_day=first_day, last_day=last_day)
        .groupBy(*STORE_KEY)
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    first, last = as_date(first_day), as_date(last_day)
    o = oc.classify(outcomes).where(F.col("business_date").between(F.lit(first), F.lit(last)))
    per_day = o.groupBy(*STORE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.col("ok").cast("int")).alias("delivered")
    )
    return (
        sales.join(per_day, list(STORE_KEY), "left")
        .where(F.coalesce(F.col("delivered"), F.lit(0)) == 0)
        .select(*STORE_KEY, "lines", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )


def missing_delivery_days(
    spark: SparkSession, base: str, first_day: date | str | None = None, last_day: date | str | None = None
) -> DataFrame:
    """Store-days in a window (default: the whole span of sale days) that
    have sales to export but no successful delivery on record."""
    t = load_tables(spark, base)
    if first_day is None or last_day is None:
        span = sale_day_span(t.tickets)
        first_day, last_day = first_day or span[0], last_day or span[1]
    return missing_days(t.tickets, t.ticket_lines, t.outcomes, first_day, last_day)


MISSING_DELIVERY_DAYS_SQL = f"""
WITH s AS (SELECT device_id, business_date, count(*) AS lines FROM ({q.sale_lines()})
           WHERE business_date BETWEEN {FIRST_DAY_SQL} AND {LATEST_DAY_SQL} GROUP BY ALL),
o AS (SELECT device_id, business_date, count(*) AS attempts, bool_or(ok) AS delivered
      FROM ({CLASSIFIED_OUTCOMES_SQL}) GROUP BY ALL)
SELECT s.device_id, s.business_date, s.lines, coalesce(o.attempts, 0) AS attempts
FROM s LEFT JOIN o USING (device_id, business_date)
WHERE NOT coalesce(o.delivered, false)
"""


def stale_export_days(spark: SparkSession, base: str) -> DataFrame:
    """Delivered store-days with tickets changed after the last good
    delivery, which therefore need a re-export."""
    t = load_tables(spark, base)
    last_ok = (
        oc.classify(t.outcomes)
        .where(F.col("ok") & F.col("finished_at").isNotNull())
        .groupBy(*STORE_KEY)
        .agg(F.max("finished_at").alias("last_ok"))
    )
    heads = t.tickets.where(F.col("date_creation").isNotNull()).select(
        "device_id", F.to_date("date_creation").alias("business_date"), "date_update"
    )
    return (
        heads.join(last_ok, list(STORE_KEY), "inner")
        .where(F.col("date_update") > F.col("last_ok"))
        .groupBy(*STORE_KEY, "last_ok")
        .agg(F.count(F.lit(1)).alias("changed_tickets"), F.max("date_update").alias("last_change"))
    )


STALE_EXPORT_DAYS_SQL = f"""
WITH l AS (SELECT device_id, business_date, max(finished_at) AS last_ok
           FROM ({CLASSIFIED_OUTCOMES_SQL}) WHERE ok AND finished_at IS NOT NULL GROUP BY ALL)
SELECT l.device_id, l.business_date, l.last_ok, count(*) AS changed_tickets, max(t.date_update) AS last_change
FROM l JOIN tickets t ON t.device_id = l.device_id AND CAST(t.date_creation AS DATE) = l.business_date
WHERE t.date_update > l.last_ok
GROUP BY ALL
"""


def recorded_count_drift(spark: SparkSession, base: str) -> DataFrame:
    """Store-days whose last recorded export row count differs from what the
    data gives now."""
    t = load_tables(spark, base)
    recorded = (
        t.outcomes.where(F.col("row_count").isNotNull() & F.col("finished_at").isNotNull())
        .groupBy(*STORE_KEY)
        .agg(F.max_by("row_count", F.struct("finished_at", "request_id")).alias("recorded"))
    )
    current = (
        sale_lines(t.tickets, t.ticket_lines)
        .join(recorded.select(*STORE_KEY), list(STORE_KEY), "left_semi")
        .groupBy(*STORE_KEY)
        .agg(F.count(F.lit(1)).alias("current"))
    )
    return (
        recorded.join(current, list(STORE_KEY), "left")
        .withColumn("current", F.coalesce("current", F.lit(0)).cast("bigint"))
        .where(F.col("current") != F.col("recorded"))
        .select(*STORE_KEY, "recorded", "current", (F.col("current") - F.col("recorded")).alias("diff"))
    )


RECORDED_COUNT_DRIFT_SQL = f"""
WITH r AS (SELECT device_id, business_date, arg_max(row_count, (finished_at, request_id)) AS recorded
           FROM outcomes WHERE row_count IS NOT NULL AND finished_at IS NOT NULL GROUP BY ALL),
c AS (SELECT device_id, business_date, count(*) AS n FROM ({q.sale_lines()}) GROUP BY ALL)
SELECT r.device_id, r.business_date, r.recorded, coalesce(c.n, 0) AS current,
       coalesce(c.n, 0) - r.recorded AS diff
FROM r LEFT JOIN c USING (device_id, business_date) WHERE coalesce(c.n, 0) <> r.recorded
"""


# --- store settings -----------------------------------------------------------------


def store_schedule_parse(spark: SparkSession, base: str) -> DataFrame:
    """Each store's daily export time: validity, hour, minute, whether it fires."""
    stores = load_tables(spark, base).stores
    hour, minute = sched.schedule_hour("schedule"), sched.schedule_minute("schedule")
    return stores.select(
        "device_id",
        sched.schedule_valid("schedule").alias("valid"),
        hour.alias("sched_hour"),
        minute.alias("sched_minute"),
        sched.schedule_fires(hour, minute).alias("fires"),
    )


STORE_SCHEDULE_PARSE_SQL = """
WITH p AS (SELECT device_id, coalesce(regexp_full_match(trim(schedule), '[0-9]{2}:[0-9]{2}'), false) AS valid,
                  trim(schedule) AS s FROM stores),
h AS (SELECT device_id, valid,
             CASE WHEN valid THEN CAST(substr(s, 1, 2) AS INTEGER) ELSE 23 END AS sched_hour,
             CASE WHEN valid THEN CAST(substr(s, 4, 2) AS INTEGER) ELSE 30 END AS sched_minute FROM p)
SELECT *, sched_hour * 60 + sched_minute <= 1439 AS fires FROM h
"""


def upload_settings(stores: DataFrame) -> DataFrame:
    """Delivery settings of each store, validated and defaulted."""
    url = sched.strip_space("upload_url")
    ok = F.coalesce(url.isNotNull() & (url != "") & (url != UNSET_URL_PLACEHOLDER), F.lit(False))
    return stores.select(
        "device_id",
        ok.alias("url_ok"),
        F.when(~ok, F.lit(URL_NOT_CONFIGURED)).alias("error"),
        F.coalesce(F.col("upload_field"), F.lit(DEFAULT_UPLOAD_FIELD)).alias("field"),
        F.coalesce(F.length(sched.strip_space("api_key")) > 0, F.lit(False)).alias("sends_key"),
        F.col("upload_timeout_s").alias("timeout_s"),
        F.when(ok, url).alias("url"),
        F.when(F.length(sched.strip_space("api_key")) > 0, sched.strip_space("api_key")).alias("api_key"),
    )


def upload_config_check(spark: SparkSession, base: str) -> DataFrame:
    """Validate each store's delivery settings before any upload; stores
    whose endpoint is unusable are quarantined from delivery."""
    return upload_settings(load_tables(spark, base).stores).select(
        "device_id", "url_ok", "error", "field", "sends_key", "timeout_s"
    )


UPLOAD_CONFIG_CHECK_SQL = """
WITH s AS (SELECT *, trim(upload_url) AS url FROM stores)
SELECT device_id, coalesce(url IS NOT NULL AND url <> '' AND url <> 'CHANGE_ME', false) AS url_ok,
       CASE WHEN coalesce(url IS NOT NULL AND url <> '' AND url <> 'CHANGE_ME', false) THEN NULL
            ELSE '[api] url is not configured' END AS error,
       coalesce(upload_field, 'file') AS field,
       coalesce(length(trim(api_key)) > 0, false) AS sends_key, upload_timeout_s AS timeout_s
FROM s
"""


def last_run_per_device(spark: SparkSession, base: str) -> DataFrame:
    """Per store, the label of its latest counted run (batch form; the
    streaming job keeps the same state across restarts)."""
    t = load_tables(spark, base)
    return oc.last_runs(t.outcomes, t.stores)


LAST_RUN_PER_DEVICE_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_OUTCOMES_SQL}) WHERE finished_at IS NOT NULL AND kind <> 'date'),
l AS (SELECT device_id,
             arg_max(CASE WHEN kind = 'reconcile' THEN 'reconcile @ ' || strftime(finished_at, '%Y-%m-%d %H:%M:%S')
                          ELSE kind || ' ' || coalesce(message, strftime(business_date, '%Y-%m-%d') || ': no result')
                     END, (finished_at, request_id)) AS last_run,
             max(finished_at) AS last_time
      FROM c GROUP BY device_id)
SELECT s.device_id, coalesce(l.last_run, 'never') AS last_run, l.last_time
FROM stores s LEFT JOIN l USING (device_id)
"""

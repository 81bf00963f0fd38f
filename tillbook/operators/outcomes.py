"""Export outcome accounting: classification, tallies and reports.

An outcome row records one store-day export attempt of a run.  The log is
appended at least once, so exact copies occur; a run-day
``(request_id, business_date)`` identifies a row, and its copies are equal,
so de-duplicating on that key is the same as dropping exact copies and
cheaper than comparing every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.timefmt import date_text, seconds_text

RUN_DAY = ("request_id", "business_date")


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per run-day (exact copies once)."""
    return outcomes.dropDuplicates(list(RUN_DAY))


def _set(c: str) -> Column:
    return F.col(c).isNotNull()


def outcome_ok() -> Column:
    """Delivered: no export or upload error, a row count and an HTTP status
    200-299."""
    return F.coalesce(
        ~_set("export_error")
        & ~_set("upload_error")
        & _set("row_count")
        & F.col("http_status").between(200, 299),
        F.lit(False),
    )


def outcome_message() -> Column:
    """One-line result text of an attempt, or null for a run that died."""
    d = date_text("business_date")
    n = F.col("row_count").cast("string")
    s = F.col("http_status").cast("string")
    return (
        F.when(_set("export_error"), F.concat(d, F.lit(": export FAILED ("), F.col("export_error"), F.lit(")")))
        .when(
            _set("upload_error"),
            F.concat(d, F.lit(": rows="), n, F.lit(" upload=FAILED ("), F.col("upload_error"), F.lit(")")),
        )
        .when(
            _set("http_status"),
            F.concat(
                d,
                F.lit(": rows="),
                n,
                F.when(F.col("http_status").between(200, 299), F.lit(" upload=OK http=")).otherwise(
                    F.lit(" upload=FAILED http=")
                ),
                s,
            ),
        )
    )


def result_class() -> Column:
    """Result class of an attempt, checked in this order."""
    return (
        F.when(_set("export_error"), F.lit("export_failed"))
        .when(_set("upload_error"), F.lit("upload_error"))
        .when(F.col("http_status").between(200, 299), F.lit("http_ok"))
        .when(_set("http_status"), F.lit("http_failed"))
        .otherwise(F.lit("no_result"))
    )


def classify(outcomes: DataFrame) -> DataFrame:
    """Distinct outcome rows with ``ok`` and ``message`` added."""
    return distinct_outcomes(outcomes).withColumn("ok", outcome_ok()).withColumn("message", outcome_message())


def day_line() -> Column:
    """A report line for one day: its message, or ``D: no result``."""
    return F.coalesce(F.col("message"), F.concat(date_text("business_date"), F.lit(": no result")))


def backfill_tally(outcomes: DataFrame) -> DataFrame:
    """Per reconcile run: days delivered, days failed, whether all succeeded."""
    runs = classify(outcomes.where(F.col("kind") == "reconcile"))
    return runs.groupBy("request_id").agg(
        F.min("device_id").alias("device_id"),
        F.count_if("ok").alias("ok_days"),
        F.count_if(~F.col("ok")).alias("failed_days"),
    ).withColumn("all_ok", F.col("failed_days") == 0)


def backfill_report(outcomes: DataFrame) -> DataFrame:
    """Per reconcile run: the tally line, then one line per day, newest first."""
    runs = classify(outcomes.where(F.col("kind") == "reconcile"))
    agg = runs.groupBy("request_id").agg(
        F.min("device_id").alias("device_id"),
        F.count_if("ok").alias("ok_days"),
        F.count_if(~F.col("ok")).alias("failed_days"),
        F.sort_array(F.collect_list(F.struct("business_date", day_line().alias("line"))), asc=False).alias("days"),
    )
    tally = F.concat(
        F.lit("reconcile: ok="), F.col("ok_days").cast("string"), F.lit(" failed="), F.col("failed_days").cast("string")
    )
    lines = F.transform("days", lambda x: x["line"])
    return agg.select(
        "request_id", "device_id", F.array_join(F.concat(F.array(tally), lines), "\n").alias("report")
    )


def run_label() -> Column:
    """Status label of a run row: ``reconcile @ time`` or ``kind message``."""
    return F.when(
        F.col("kind") == "reconcile", F.concat(F.lit("reconcile @ "), seconds_text("finished_at"))
    ).otherwise(F.concat(F.col("kind"), F.lit(" "), day_line()))


def counted_runs(outcomes: DataFrame) -> DataFrame:
    """Outcome rows that count for a till's last run: distinct, finished, and
    not a command-line date run."""
    return classify(outcomes).where(F.col("finished_at").isNotNull() & (F.col("kind") != "date"))


def last_runs(outcomes: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store: label and time of its latest counted run, ``never`` without."""
    latest = (
        counted_runs(outcomes)
        .groupBy("device_id")
        .agg(F.max(F.struct("finished_at", "request_id", run_label().alias("label"))).alias("last"))
    )
    return stores.select("device_id").join(latest, "device_id", "left").select(
        "device_id",
        F.coalesce(F.col("last.label"), F.lit("never")).alias("last_run"),
        F.col("last.finished_at").alias("last_time"),
    )

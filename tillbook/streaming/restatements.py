"""Store-day totals that follow tickets when they are cancelled or dated anew.

Ticket versions stream in.  A ticket counts on the day that its highest version
names; when a higher one arrives, what the ticket added before is taken off and
added where it belongs now.  Each batch stores two things under its id: the
changes per store-day, whose sum is the result, and what its tickets count for
since, so that the next change can be undone exactly.  A batch that runs again
replaces its own rows, and a version that arrives again or too late changes
nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import money
from tillbook.operators.sales import STORE_KEY, exportable_line_items
from tillbook.session import pin
from tillbook.sources.tables import load_tables
from tillbook.streaming.runner import start

#: ``version`` counts from 1, the ticket as it was rung.
VERSION_SCHEMA = "device_id string, ticket_id bigint, version int, sale_time timestamp_ntz, cancelled boolean"
STATE_SCHEMA = "device_id string, ticket_id bigint, first_seen boolean, version int, day date, lines bigint, ttc decimal(30,2)"

_TICKET = ["device_id", "ticket_id"]


def _known(spark: SparkSession, output: str, batch_id: int, tickets: DataFrame) -> DataFrame:
    """What earlier batches last stored of some tickets, in columns with a ``was_`` before their names."""
    names = [c for c in spark.createDataFrame([], STATE_SCHEMA).columns if c not in _TICKET]
    try:
        state = spark.read.schema(f"{STATE_SCHEMA}, batch bigint").parquet(f"{output}/tickets")
    except AnalysisException:  # the first batch
        return spark.createDataFrame([], STATE_SCHEMA).select(*_TICKET, *[F.col(c).alias(f"was_{c}") for c in names])
    seen = tickets.agg(F.min("ticket_id").alias("low"), F.max("ticket_id").alias("high")).first()  # reaches the scan
    state = state.where((F.col("batch") < batch_id) & F.col("ticket_id").between(seen["low"], seen["high"]))
    latest = state.join(tickets, _TICKET, "left_semi").groupBy(*_TICKET).agg(F.max_by(F.struct(*names), "batch").alias("was"))
    return latest.select(*_TICKET, *[F.col(f"was.{c}").alias(f"was_{c}") for c in names])


def maintain_restated_totals(
    spark: SparkSession, base: str, versions: DataFrame, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the job on a stream of VERSION_SCHEMA; a ticket's lines are those
    that ``ticket_lines`` holds when its version arrives."""

    def restate(batch: DataFrame, batch_id: int) -> None:
        day = F.when(~F.col("cancelled"), F.to_date("sale_time"))
        seen = batch.withColumn("day", day).groupBy(*_TICKET).agg(
            F.max(F.col("version") == 1).alias("brings_first"),
            F.max(F.when(F.col("version") == 1, F.col("day"))).alias("first_day"),
            F.max("version").alias("version"),
            F.max_by("day", "version").alias("day"),
        )
        seen = pin(seen, "ticket-versions")
        if not seen.limit(1).count():
            return
        lines = exportable_line_items(load_tables(spark, base).ticket_lines).join(seen.select(*_TICKET), _TICKET, "left_semi")
        sums = lines.groupBy(*_TICKET).agg(F.count(F.lit(1)).alias("lines"), F.sum(money.gross("mtt_total")).cast(money.CENTS_SUM).alias("ttc"))
        merged = seen.join(sums, _TICKET, "left").fillna(0, ["lines"]).withColumn("ttc", F.coalesce("ttc", F.lit(0).cast(money.CENTS_SUM)))
        merged = merged.join(_known(spark, output, batch_id, seen.select(*_TICKET)), _TICKET, "left")
        news = F.col("was_version").isNull() | (F.col("version") > F.col("was_version"))
        first = F.col("brings_first") & ~F.coalesce("was_first_seen", F.lit(False))
        merged = pin(merged.withColumn("news", news).withColumn("first", first).where("news or first"), "restated")

        def change(rows: DataFrame, on: str, sign: int, kind: str, lines: str = "lines", ttc: str = "ttc") -> DataFrame:
            counted = rows.where(F.col(on).isNotNull() & (F.col(lines) > 0))
            values = {"first_lines": F.lit(0), "first_ttc": F.lit(0), "lines": F.lit(0), "tickets": F.lit(0), "total_ttc": F.lit(0)}
            now = {"first_lines": F.col(lines), "first_ttc": F.col(ttc)} if kind == "first" else {"lines": F.col(lines), "tickets": F.lit(1), "total_ttc": F.col(ttc)}
            types = {name: money.CENTS_SUM if name.endswith("ttc") else "bigint" for name in values}
            return counted.select("device_id", F.col(on).alias("business_date"), *[(sign * value).cast(types[name]).alias(name) for name, value in (values | now).items()])

        changes = change(merged.where("first"), "first_day", 1, "first").unionByName(change(merged.where("news"), "day", 1, "now"))
        changes = changes.unionByName(change(merged.where("news"), "was_day", -1, "now", "was_lines", "was_ttc"))
        _summed(changes).write.mode("overwrite").parquet(f"{output}/changes/batch={batch_id}")
        kept = {name: F.when(F.col("news"), F.col(name)).otherwise(F.col(f"was_{name}")).alias(name) for name in ("version", "day", "lines", "ttc")}
        state = merged.select(*_TICKET, (F.col("brings_first") | F.coalesce("was_first_seen", F.lit(False))).alias("first_seen"), *kept.values())
        state.write.mode("overwrite").parquet(f"{output}/tickets/batch={batch_id}")

    return start(versions, checkpoint, batch=restate, trigger=trigger)


def _summed(changes: DataFrame) -> DataFrame:
    counts, amounts = ("first_lines", "lines", "tickets"), ("first_ttc", "total_ttc")
    sums = {name: F.sum(name).cast("bigint") for name in counts} | {name: F.sum(name).cast(money.CENTS_SUM) for name in amounts}
    return changes.groupBy(*STORE_KEY).agg(*[sums[name].alias(name) for name in ("first_lines", "first_ttc", "lines", "tickets", "total_ttc")])


def restated_totals(spark: SparkSession, output: str) -> DataFrame:
    """Per store-day: lines and amount as first rung, and lines, tickets and
    amount as of the latest versions."""
    return _summed(spark.read.parquet(f"{output}/changes")).where("first_lines > 0 or lines > 0")

"""Continuously maintained store-day totals as ticket lines arrive.

Ticket lines stream in; tickets and stores are tables.  Each micro-batch
joins its new lines to their tickets, keeps the exportable ones and reduces
them to one partial row per (store-day, ticket): line count, refund count
and the sums of the rounded gross, net and VAT.  The partials of a batch are
written under the batch id, so a replayed batch replaces its own partials
and a restart neither loses nor double-counts lines.  The totals are the sum
of all partials per store-day, with tickets counted once across batches;
a late line simply adds a partial to its own, possibly old, day.

A line can land before its ticket.  Lines without a ticket wait: every batch
takes over those of the batch before and leaves its own, and the totals count
waiting lines whose ticket has landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import money
from tillbook.operators.sales import BROADCAST_TICKET_LIMIT, STORE_KEY, active, nonzero_amount, sale_lines
from tillbook.session import pin
from tillbook.sources.tables import SCHEMAS, load_tables
from tillbook.streaming.runner import finish, job_folders, start, stream_snapshot_table


def totals_from_partials(partials: DataFrame) -> DataFrame:
    """Store-day totals from per-batch, per-ticket partial rows."""
    per_ticket = partials.groupBy(*STORE_KEY, "ticket_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("ttc").alias("ttc"),
        F.sum("ht").alias("ht"),
        F.sum("tva").alias("tva"),
        F.sum("refunds").alias("refunds"),
    )
    return per_ticket.groupBy(*STORE_KEY).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ttc").cast(money.CENTS_SUM).alias("total_ttc"),
        F.sum("ht").cast(money.CENTS_SUM).alias("total_ht"),
        F.sum("tva").cast(money.CENTS_SUM).alias("total_tva"),
        F.sum("refunds").cast("bigint").alias("refund_lines"),
    )


def _tickets_of(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """The tickets that some lines name.  The id range reaches the ticket scan,
    and up to a fixed number of ticket keys the tickets are not shuffled."""
    keys = pin(lines.select("device_id", F.col("mvm_caisse_id").alias("id")).distinct(), "ticket-keys")
    seen = keys.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).first()
    near = tickets.where(F.col("id").between(F.lit(seen["low"]).cast("bigint"), F.lit(seen["high"]).cast("bigint")))
    keys = F.broadcast(keys) if seen["n"] <= BROADCAST_TICKET_LIMIT else keys.hint("merge")
    return pin(near.join(keys, ["device_id", "id"], "left_semi"), "batch-tickets")


def _partials(tickets: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per (store-day, ticket) of the lines that have a ticket."""
    sales = sale_lines(tickets, lines, stores=stores, store_dates=False)
    return sales.groupBy(*STORE_KEY, "ticket_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(money.gross("mtt_total")).alias("ttc"),
        F.sum(money.net("mtt_total", F.col("vat_rate"))).alias("ht"),
        F.sum(money.vat("mtt_total", F.col("vat_rate"))).alias("tva"),
        F.count_if(F.col("mtt_total") < 0).alias("refunds"),
    )


def maintain_store_day_totals(
    spark: SparkSession, base: str, checkpoint: str, output: str, source: DataFrame | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start the job that keeps partial totals under ``output`` (``trigger`` as
    for ``runner.start``); ``current_store_day_totals`` reads them."""
    stream = source if source is not None else stream_snapshot_table(spark, base, "ticket_lines")
    schema = SCHEMAS["ticket_lines"]

    def add_partials(batch: DataFrame, batch_id: int) -> None:
        t = load_tables(spark, base)  # anew for each batch: tickets land meanwhile
        lines = batch
        if batch_id > 0:
            lines = lines.unionByName(spark.read.schema(schema).parquet(f"{output}/waiting/batch={batch_id - 1}"))
        lines = pin(lines.where(active("is_annule") & nonzero_amount()), "batch-lines")
        tickets = _tickets_of(t.tickets, lines)
        _partials(tickets, lines, t.stores).write.mode("overwrite").parquet(f"{output}/partials/batch={batch_id}")
        keys = tickets.select("device_id", F.col("id").alias("mvm_caisse_id"))
        waiting = lines.join(keys, ["device_id", "mvm_caisse_id"], "left_anti").select(*schema.names)
        # A row of nulls marks the batch as the latest, also when no line waits; no total counts it.
        marker = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        waiting.unionByName(marker).write.mode("overwrite").parquet(f"{output}/waiting/batch={batch_id}")

    return start(stream, checkpoint, batch=add_partials, trigger=trigger)


def current_store_day_totals(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Store-day totals of all lines so far whose ticket has landed."""
    t = load_tables(spark, base)
    waiting = spark.read.parquet(f"{output}/waiting")
    latest = waiting.agg(F.max("batch")).first()[0]
    lines = waiting.where(F.col("batch") == latest).drop("batch")
    landed = _partials(_tickets_of(t.tickets, lines), lines, t.stores)
    return totals_from_partials(spark.read.parquet(f"{output}/partials").drop("batch").unionByName(landed))


def streaming_store_day_totals(
    spark: SparkSession,
    base: str,
    checkpoint: str | None = None,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Store-day export totals kept up to date from a stream of ticket lines
    (each store at its own VAT rate, dated by creation time)."""
    checkpoint, output = job_folders(spark, "store-day-totals", checkpoint, output)
    finish(maintain_store_day_totals(spark, base, checkpoint, output, source))
    return current_store_day_totals(spark, base, output)

"""Refunds and the sales that they give back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.pairing import take_latest
from tillbook.operators.sales import sale_lines
from tillbook.session import pin
from tillbook.sources.tables import load_tables

#: What a refund and its sale have in common, signs aside.
ITEM = ("device_id", "article_id", "_quantity", "_amount")


def match_refunds(lines: DataFrame) -> DataFrame:
    """Per refund line the sale line of the same till, article, quantity and amount
    that it gives back: the latest one before it that no earlier refund took.

    ``lines`` comes from ``sale_lines``.  Only items that were refunded at all are
    sorted and paired."""
    sign = F.when((F.col("quantite") > 0) & (F.col("mtt_total") > 0), True).when((F.col("quantite") < 0) & (F.col("mtt_total") < 0), False)
    items = lines.select(
        "device_id", "article_id", F.abs("quantite").alias("_quantity"), F.abs("mtt_total").alias("_amount"),
        "sale_time", "ticket_id", "quantite", "mtt_total", sign.alias("_sale"),
    )
    items = pin(items.where("_sale is not null"), "sales-and-refunds")
    refunded = items.where("not _sale").select(*ITEM).distinct()
    # At the same time refunds come first: the sale must be strictly earlier.
    pairs = take_latest(
        items.join(refunded, list(ITEM), "left_semi"), ITEM, ("sale_time", "_sale", "ticket_id"), "_sale", F.struct("ticket_id", "sale_time")
    )
    return pairs.select(
        "device_id", F.col("ticket_id").alias("refund_ticket"), F.col("sale_time").alias("refunded_at"), "article_id", "quantite", "mtt_total",
        F.col("taken.ticket_id").alias("sale_ticket"), F.col("taken.sale_time").alias("sold_at"),
    )


def refund_origins(spark: SparkSession, base: str) -> DataFrame:
    """Every refund with the sale it gives back; refunds without one stand out by nulls."""
    t = load_tables(spark, base)
    return match_refunds(sale_lines(t.tickets, t.ticket_lines))

"""Articles that customers buy together."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.sales import active, exportable_tickets, meet_all_tickets
from tillbook.plans import sql_fragments as q
from tillbook.session import pin
from tillbook.sources.tables import load_tables

#: Articles from which a basket's pairs are made by several tasks.
LARGE_BASKET = 200


def frequent_pairs(items: DataFrame, min_share: Decimal | float | str) -> DataFrame:
    """Article pairs in at least ``min_share`` of all baskets, with their lift.

    ``items`` holds each ``device_id, ticket_id, article_id`` once.  A pair can't
    be more frequent than its articles, so rare articles leave before any pair is
    made.  That leaves at most (articles per basket / ``min_share``) of them,
    however large the chain is; the pairs of large baskets are spread over tasks.
    """
    ticket = ["device_id", "ticket_id"]
    total = items.select(*ticket).distinct().count()
    least = max(1, math.ceil(Decimal(str(min_share)) * total))
    articles = pin(items.groupBy("article_id").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least), "articles")
    baskets = items.join(articles.select("article_id"), "article_id", "left_semi").groupBy(*ticket).agg(F.sort_array(F.collect_list("article_id")).alias("articles"))
    baskets = pin(baskets.where("size(articles) > 1").select("articles"), "baskets")
    firsts = baskets.select("articles", F.posexplode("articles").alias("i", "article_a"))
    firsts = firsts.select("article_a", F.expr("slice(articles, i + 2, size(articles))").alias("others"), F.size("articles").alias("size"))
    large = firsts.where(F.col("size") > LARGE_BASKET).repartition("article_a", F.size("others"))
    spread = firsts.where(F.col("size") <= LARGE_BASKET).unionByName(large)
    pairs = spread.select("article_a", F.explode("others").alias("article_b")).groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(articles.toDF(f"article_{side}", f"baskets_{side}"), f"article_{side}")
    lift = F.col("baskets") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.where(F.col("baskets") >= least).select("article_a", "article_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def articles_bought_together(spark: SparkSession, base: str, min_share: Decimal | float | str = "0.001") -> DataFrame:
    """Article pairs on at least ``min_share`` of all tickets with sales, and how
    much more often than by chance they are bought together."""
    t = load_tables(spark, base)
    tickets = exportable_tickets(t.tickets, require_time=False).select("device_id", "ticket_id")
    tickets, lines = meet_all_tickets(tickets, t.ticket_lines)
    sold = lines.where(active("is_annule") & (F.col("mtt_total") > 0)).select("device_id", F.col("mvm_caisse_id").alias("ticket_id"), "article_id")
    return frequent_pairs(pin(sold.join(tickets, ["device_id", "ticket_id"]).distinct(), "basket-items"), min_share)


ARTICLES_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT device_id, ticket_id, article_id FROM ({q.sale_lines(require_time=False)}) WHERE mtt_total > 0),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT device_id, ticket_id FROM i)),
c AS (SELECT article_id, count(*) AS baskets FROM i GROUP BY ALL),
p AS (SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS baskets
      FROM i a JOIN i b ON a.device_id = b.device_id AND a.ticket_id = b.ticket_id AND a.article_id < b.article_id GROUP BY ALL)
SELECT article_a, article_b, p.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       p.baskets * n::DOUBLE / (a.baskets::DOUBLE * b.baskets) AS lift
FROM p JOIN c a ON a.article_id = article_a JOIN c b ON b.article_id = article_b, n
WHERE p.baskets * 1000 >= n
"""

"""The chain's articles as its sales show them, and lines that don't fit them."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.components import components
from tillbook.operators.sales import sale_lines
from tillbook.plans import sql_fragments as q
from tillbook.session import pin
from tillbook.sources.tables import load_tables

#: Most articles that are sent to every task; a row takes about 30 bytes.
BROADCAST_ARTICLES = 1_000_000


def sold_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exportable lines that brought money, refunds and discounts left out."""
    t = load_tables(spark, base)
    return sale_lines(t.tickets, t.ticket_lines).where("mtt_total > 0")


def catalogue(sold: DataFrame) -> DataFrame:
    """One row per article: current label, first and last day sold, number of stores,
    most frequent unit price, and whether it is sold by weight.

    All lines are counted once, by article, store, label and price; the rest works
    on these counts, so an article that sells everywhere fills no task."""
    price = F.when(F.col("quantite") > 0, money.unit_price("mtt_total", "quantite"))
    counts = pin(
        sold.groupBy("article_id", "device_id", "libelle", price.alias("price")).agg(
            F.count(F.lit(1)).alias("n"), F.min("sale_time").alias("first"), F.max("sale_time").alias("last"),
            F.coalesce(F.bool_or(F.col("quantite") % 1 != 0), F.lit(False)).alias("weighed"),
        ),
        "article-counts",
    )
    articles = counts.groupBy("article_id").agg(
        F.to_date(F.min("first")).alias("first_sold"), F.to_date(F.max("last")).alias("last_sold"),
        F.count_distinct("device_id").alias("stores"), F.bool_or("weighed").alias("by_weight"),
    )
    labels = counts.where("libelle is not null").groupBy("article_id", "last").agg(F.min("libelle").alias("label"))
    labels = labels.groupBy("article_id").agg(F.max_by("label", "last").alias("label"))
    prices = counts.where("price is not null").groupBy("article_id", "price").agg(F.sum("n").alias("n"))
    prices = prices.groupBy("article_id").agg(F.max_by("price", F.struct("n", -F.col("price"))).cast("decimal(20,2)").alias("unit_price"))
    return articles.join(labels, "article_id", "left").join(prices, "article_id", "left").select(
        "article_id", "label", "first_sold", "last_sold", "stores", "unit_price", "by_weight"
    )


def article_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The chain's article master, built from its sales."""
    return catalogue(sold_lines(spark, base))


_SOLD = f"s AS (SELECT *, CASE WHEN quantite > 0 THEN {q.unit_price()} END AS price FROM ({q.sale_lines()}) WHERE mtt_total > 0)"
_PRICES = """
p AS (SELECT article_id, price AS usual_price FROM (SELECT article_id, price, count(*) AS n FROM s WHERE price IS NOT NULL GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY n DESC, price) = 1)
"""

ARTICLE_CATALOGUE_SQL = f"""
WITH {_SOLD}, {_PRICES},
l AS (SELECT article_id, libelle FROM s WHERE libelle IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY sale_time DESC, libelle) = 1)
SELECT s.article_id, any_value(l.libelle) AS label, min(business_date) AS first_sold, max(business_date) AS last_sold,
       count(DISTINCT device_id) AS stores, any_value(usual_price) AS unit_price, coalesce(bool_or(s.quantite % 1 <> 0), false) AS by_weight
FROM s LEFT JOIN l USING (article_id) LEFT JOIN p USING (article_id) GROUP BY s.article_id
"""


def mispriced_lines(spark: SparkSession, base: str, factor: Decimal | int | str = 2) -> DataFrame:
    """Lines whose price per unit is more than ``factor`` times below or above the
    article's usual one, with what they brought beyond it.

    Prices are compared as products, so nothing is rounded.  Up to a million usual
    prices go to every task; more are joined by article, where adaptive execution
    splits the most frequent ones."""
    sold = pin(sold_lines(spark, base), "sold-lines")
    usual = pin(catalogue(sold).where("unit_price > 0").select("article_id", F.col("unit_price").alias("usual_price")), "usual-prices")
    lines = sold.where("quantite > 0").join(F.broadcast(usual) if usual.count() <= BROADCAST_ARTICLES else usual.hint("merge"), "article_id")
    times = F.lit(Decimal(str(factor))).cast("decimal(9,3)")
    expected = F.col("usual_price") * F.col("quantite")
    direction = F.when(F.col("mtt_total") * times < expected, "low").when(F.col("mtt_total") > expected * times, "high")
    return lines.withColumn("direction", direction).where("direction is not null").select(
        "device_id", "ticket_id", "idx_element", "article_id", "quantite", "mtt_total", "direction", "usual_price",
        F.round(F.col("mtt_total") - expected, 2).cast("decimal(30,2)").alias("difference"),
    )


MISPRICED_LINES_SQL = f"""
WITH {_SOLD}, {_PRICES},
c AS (SELECT *, CAST(mtt_total * 100000 AS HUGEINT) AS got, CAST(usual_price * 100 AS HUGEINT) * CAST(quantite * 1000 AS HUGEINT) AS expected
      FROM s JOIN p USING (article_id) WHERE quantite > 0 AND usual_price > 0)
SELECT device_id, ticket_id, idx_element, article_id, quantite, mtt_total,
       CASE WHEN got < expected THEN 'low' ELSE 'high' END AS direction, usual_price,
       {q.cents(q.half_up('(got - expected)', '1000'))} AS difference
FROM c WHERE 2 * got < expected OR got > 2 * expected
"""


def _plain_names(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for labels in batches:
        yield labels.map(lambda label: " ".join(unicodedata.normalize("NFKC", label).lower().split()))


def same_products(names: DataFrame, prices: DataFrame) -> DataFrame:
    """Articles that stand for one product: they share a name and the usual price,
    directly or by way of others.

    ``names`` holds ``article_id`` and ``libelle``, ``prices`` one ``unit_price``
    for each ``article_id``.  Names are compared without regard to case, white
    space and compatibility forms.  Each article is linked with the first one of
    its name and price only, so a common name makes no more links than articles.
    """
    plain = F.pandas_udf(_plain_names, "string")
    labels = names.where("libelle is not null").select("article_id", "libelle").distinct().select("article_id", plain("libelle").alias("name"))
    priced = prices.where("unit_price is not null").select("article_id", "unit_price")
    named = pin(labels.where("name != ''").distinct().join(priced, "article_id"), "article-names")
    first = named.groupBy("name", "unit_price").agg(F.min("article_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = pin(components(named.join(first, ["name", "unit_price"]).select("a", F.col("article_id").alias("b"))), "products")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("articles"))
    return groups.join(sizes, "component").withColumnRenamed("node", "article_id").join(priced, "article_id").select(
        F.col("component").alias("product_id"), "article_id", "articles", "unit_price"
    )


def duplicate_articles(spark: SparkSession, base: str) -> DataFrame:
    """Article numbers of the same product, to clean the chain's article list."""
    sold = pin(sold_lines(spark, base).select("article_id", "device_id", "libelle", "quantite", "mtt_total", "sale_time"), "sold-lines")
    return same_products(sold, catalogue(sold))

"""Sales and data-quality reports over the exported lines.

Every report reads whole tables and aggregates with partial (map-side)
aggregation.  Reports that count distinct tickets aggregate twice - first
per ticket, then per report key - which keeps the shuffle to one row per
ticket and avoids Spark's row-expanding distinct aggregation.  Money sums
add the per-line values rounded to cents, as the export prints them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.timefmt import as_date, as_datetime, local_time
from tillbook.operators.numbering import running_max_before
from tillbook.operators.periods import day_requests
from tillbook.operators.sales import STORE_KEY, cancels, sale_lines, with_cashier
from tillbook.plans import sql_fragments as q
from tillbook.plans.defaults import sale_day_span
from tillbook.session import pin
from tillbook.sources.tables import load_tables

CENTS_SUM = money.CENTS_SUM


def _lines_by_ticket(sales: DataFrame, keys: tuple[str, ...], with_rate: bool = False) -> DataFrame:
    """First aggregation level: one row per (keys, ticket)."""
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.sum(money.gross("mtt_total")).alias("ttc"),
        F.count_if(F.col("mtt_total") < 0).alias("refunds"),
        F.sum(F.when(F.col("mtt_total") < 0, money.gross("mtt_total"))).alias("refund_ttc"),
    ]
    if with_rate:
        aggs += [
            F.sum(money.net("mtt_total", F.col("vat_rate"))).alias("ht"),
            F.sum(money.vat("mtt_total", F.col("vat_rate"))).alias("tva"),
        ]
    return sales.groupBy(*keys, "ticket_id").agg(*aggs)


# --- store_day_totals -----------------------------------------------------------


def store_day_totals_of(sales: DataFrame) -> DataFrame:
    """Per store-day export accounting from exportable lines with a rate."""
    per_ticket = _lines_by_ticket(sales, STORE_KEY, with_rate=True)
    return per_ticket.groupBy(*STORE_KEY).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ttc").cast(CENTS_SUM).alias("total_ttc"),
        F.sum("ht").cast(CENTS_SUM).alias("total_ht"),
        F.sum("tva").cast(CENTS_SUM).alias("total_tva"),
        F.sum("refunds").cast("bigint").alias("refund_lines"),
    )


def store_day_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per store-day: lines, tickets, and sums of the rounded gross, net and
    VAT columns at each store's own rate; refund lines."""
    t = load_tables(spark, base)
    sales = sale_lines(t.tickets, t.ticket_lines, stores=t.stores, store_dates=False)
    return store_day_totals_of(sales)


STORE_DAY_TOTALS_SQL = f"""
WITH s AS ({q.sale_lines()}),
r AS (SELECT s.*, CAST(coalesce(st.vat_rate, 10) AS DECIMAL(7,4)) AS rate
      FROM s LEFT JOIN stores st ON st.device_id = s.device_id)
SELECT device_id, business_date, count(*) AS lines, count(DISTINCT ticket_id) AS tickets,
       CAST(sum({q.gross()}) AS DECIMAL(30,2)) AS total_ttc,
       CAST(sum({q.net(rate='rate')}) AS DECIMAL(30,2)) AS total_ht,
       CAST(sum({q.vat(rate='rate')}) AS DECIMAL(30,2)) AS total_tva,
       count(*) FILTER (WHERE mtt_total < 0) AS refund_lines
FROM r GROUP BY device_id, business_date
"""


# --- weekly_store_report ----------------------------------------------------------


def weekly_store_report(spark: SparkSession, base: str) -> DataFrame:
    """Per store and ISO week: the accounting of ``store_day_totals``, with the
    refunds' part of the gross."""
    t = load_tables(spark, base)
    sales = sale_lines(t.tickets, t.ticket_lines, stores=t.stores, store_dates=False).withColumn(
        "week_start", F.trunc("business_date", "week")
    )
    per_ticket = _lines_by_ticket(sales, ("device_id", "week_start"), with_rate=True)
    return per_ticket.groupBy(
        "device_id",
        "week_start",
        # A week belongs to the year that holds its Thursday.
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
    ).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ttc").cast(CENTS_SUM).alias("total_ttc"),
        F.sum("ht").cast(CENTS_SUM).alias("total_ht"),
        F.sum("tva").cast(CENTS_SUM).alias("total_tva"),
        F.sum("refunds").cast("bigint").alias("refund_lines"),
        F.coalesce(F.sum("refund_ttc"), F.lit(0)).cast(CENTS_SUM).alias("refund_ttc"),
    )


WEEKLY_STORE_REPORT_SQL = f"""
WITH s AS ({q.sale_lines()}),
r AS (SELECT s.*, CAST(coalesce(st.vat_rate, 10) AS DECIMAL(7,4)) AS rate,
             CAST(date_trunc('week', business_date) AS DATE) AS week_start
      FROM s LEFT JOIN stores st ON st.device_id = s.device_id)
SELECT device_id, week_start, CAST(isoyear(week_start) AS INTEGER) AS iso_year, CAST(week(week_start) AS INTEGER) AS iso_week,
       count(*) AS lines, count(DISTINCT ticket_id) AS tickets,
       CAST(sum({q.gross()}) AS DECIMAL(30,2)) AS total_ttc,
       CAST(sum({q.net(rate='rate')}) AS DECIMAL(30,2)) AS total_ht,
       CAST(sum({q.vat(rate='rate')}) AS DECIMAL(30,2)) AS total_tva,
       count(*) FILTER (WHERE mtt_total < 0) AS refund_lines,
       CAST(coalesce(sum({q.gross()}) FILTER (WHERE mtt_total < 0), 0) AS DECIMAL(30,2)) AS refund_ttc
FROM r GROUP BY device_id, week_start
"""


# --- unusual_sales_days -----------------------------------------------------------


def unusual_sales_days(spark: SparkSession, base: str, factor: float = 2) -> DataFrame:
    """Store-days that sold less than the store's usual gross of that weekday
    divided by ``factor``, or more than ``factor`` times it.

    The usual gross is the exact median over all days from the store's first
    to its last sale; days without sales count as zero and can be unusual.
    """
    t = load_tables(spark, base)
    sales = sale_lines(t.tickets, t.ticket_lines)
    daily = pin(sales.groupBy(*STORE_KEY).agg(F.sum(money.gross("mtt_total")).cast(CENTS_SUM).alias("total_ttc")), "daily-sales")
    spans = daily.groupBy("device_id").agg(F.min("business_date").alias("first"), F.max("business_date").alias("last"))
    every_day = spans.select("device_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("business_date"))
    days = every_day.join(daily, list(STORE_KEY), "left").select(
        *STORE_KEY, F.dayofweek("business_date").alias("dow"), F.coalesce("total_ttc", F.lit(0)).cast(CENTS_SUM).alias("total_ttc")
    )
    # One list per store and weekday: a value for each week of its history.
    middle = "sort_array(collect_list(total_ttc))[cast(({}) div 2 as int)]"
    usual = days.groupBy("device_id", "dow").agg(
        ((F.expr(middle.format("count(1) - 1")) + F.expr(middle.format("count(1)"))) * F.lit(Decimal("0.5"))).cast("decimal(30,3)").alias("usual_ttc")
    )
    times = F.lit(Decimal(str(factor)))
    direction = F.when(F.col("total_ttc") * times < F.col("usual_ttc"), "low").when(F.col("total_ttc") > F.col("usual_ttc") * times, "high")
    return (
        days.join(usual, ["device_id", "dow"])
        .where(F.col("usual_ttc") > 0)
        .select(*STORE_KEY, direction.alias("direction"), "total_ttc", "usual_ttc")
        .where(F.col("direction").isNotNull())
    )


UNUSUAL_SALES_DAYS_SQL = f"""
WITH d AS (SELECT device_id, business_date, sum({q.gross()}) AS total FROM ({q.sale_lines()}) GROUP BY ALL),
e AS (SELECT device_id, CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE) AS business_date
      FROM d GROUP BY device_id),
a AS (SELECT e.device_id, e.business_date, CAST(coalesce(d.total, 0) AS DECIMAL(30,2)) AS total_ttc
      FROM e LEFT JOIN d ON d.device_id = e.device_id AND d.business_date = e.business_date),
u AS (SELECT *, CAST(median(CAST(total_ttc * 100 AS BIGINT)) OVER (PARTITION BY device_id, dayofweek(business_date)) / 100
                     AS DECIMAL(30,3)) AS usual_ttc FROM a)
SELECT device_id, business_date, CASE WHEN total_ttc * 2 < usual_ttc THEN 'low' ELSE 'high' END AS direction, total_ttc, usual_ttc
FROM u WHERE usual_ttc > 0 AND (total_ttc * 2 < usual_ttc OR total_ttc > usual_ttc * 2)
"""


# --- vat_rounding_gaps ------------------------------------------------------------


def vat_rounding_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Exported lines, at each store's own rate, whose rounded net plus VAT
    differs from their rounded gross."""
    t = load_tables(spark, base)
    sales = sale_lines(t.tickets, t.ticket_lines, stores=t.stores, store_dates=False)
    rows = sales.select(
        *STORE_KEY,
        "ticket_id",
        "idx_element",
        "vat_rate",
        money.gross("mtt_total").alias("total_ttc"),
        money.net("mtt_total", F.col("vat_rate")).alias("total_ht"),
        money.vat("mtt_total", F.col("vat_rate")).alias("total_tva"),
    )
    gap = (F.col("total_ht") + F.col("total_tva") - F.col("total_ttc")).cast("decimal(21,2)")
    return rows.withColumn("gap", gap).where(F.col("gap") != 0)


VAT_ROUNDING_GAPS_SQL = f"""
WITH s AS ({q.sale_lines()}),
r AS (SELECT s.*, CAST(coalesce(st.vat_rate, 10) AS DECIMAL(7,4)) AS rate
      FROM s LEFT JOIN stores st ON st.device_id = s.device_id),
v AS (SELECT device_id, business_date, ticket_id, idx_element, rate AS vat_rate,
             {q.gross()} AS total_ttc, {q.net(rate='rate')} AS total_ht, {q.vat(rate='rate')} AS total_tva
      FROM r)
SELECT *, CAST(total_ht + total_tva - total_ttc AS DECIMAL(21,2)) AS gap FROM v
WHERE total_ht + total_tva <> total_ttc
"""


# --- refund_summary ---------------------------------------------------------------


def refund_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per store and month: exported refund lines (negative quantity) and
    discount lines (other quantities) with negative amounts, counted and
    totalled."""
    t = load_tables(spark, base)
    sales = sale_lines(t.tickets, t.ticket_lines).where(F.col("mtt_total") < 0)
    refund = F.col("quantite") < 0
    g = money.gross("mtt_total")
    return (
        sales.withColumn("month", F.trunc("business_date", "month"))
        .groupBy("device_id", "month")
        .agg(
            F.count_if(refund).alias("refund_lines"),
            F.coalesce(F.sum(F.when(refund, g)), F.lit(0)).cast(CENTS_SUM).alias("refund_total"),
            F.count_if(~F.coalesce(refund, F.lit(False))).alias("discount_lines"),
            F.coalesce(F.sum(F.when(~F.coalesce(refund, F.lit(False)), g)), F.lit(0))
            .cast(CENTS_SUM)
            .alias("discount_total"),
        )
    )


REFUND_SUMMARY_SQL = f"""
WITH s AS ({q.sale_lines()})
SELECT device_id, CAST(date_trunc('month', business_date) AS DATE) AS month,
       count(*) FILTER (WHERE quantite < 0) AS refund_lines,
       CAST(coalesce(sum({q.gross()}) FILTER (WHERE quantite < 0), 0) AS DECIMAL(30,2)) AS refund_total,
       count(*) FILTER (WHERE quantite IS NULL OR quantite >= 0) AS discount_lines,
       CAST(coalesce(sum({q.gross()}) FILTER (WHERE quantite IS NULL OR quantite >= 0), 0) AS DECIMAL(30,2))
         AS discount_total
FROM s WHERE mtt_total < 0 GROUP BY ALL
"""


# --- cashier_day_summary / unknown_cashier_sales ---------------------------------


def cashier_day_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per store, day and cashier: exported tickets, lines and gross."""
    t = load_tables(spark, base)
    keys = (*STORE_KEY, "user_id")
    per_ticket = _lines_by_ticket(sale_lines(t.tickets, t.ticket_lines), keys)
    summary = per_ticket.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("ttc").cast(CENTS_SUM).alias("total_ttc"),
    )
    return with_cashier(summary, t.cashiers).select(
        *keys, "usr_nom", "tickets", "lines", "total_ttc"
    )


CASHIER_DAY_SUMMARY_SQL = f"""
WITH s AS ({q.sale_lines()})
SELECT device_id, business_date, user_id, any_value(usr_nom) AS usr_nom,
       count(DISTINCT ticket_id) AS tickets, count(*) AS lines,
       CAST(sum({q.gross()}) AS DECIMAL(30,2)) AS total_ttc
FROM s GROUP BY device_id, business_date, user_id
"""


def unknown_cashier_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per store, exported lines whose ticket has no cashier or one the till
    does not know."""
    t = load_tables(spark, base)
    known = t.cashiers.select("device_id", F.col("id").alias("user_id"))
    # A null cashier equals none, so those tickets stay too.
    tickets = t.tickets.join(known, ["device_id", "user_id"], "left_anti")
    per_ticket = _lines_by_ticket(sale_lines(tickets, t.ticket_lines), ("device_id", "user_id"))
    return per_ticket.groupBy("device_id", "user_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ttc").cast(CENTS_SUM).alias("total_ttc"),
    )


UNKNOWN_CASHIER_SALES_SQL = f"""
WITH s AS ({q.sale_lines()})
SELECT device_id, user_id, count(*) AS lines, count(DISTINCT ticket_id) AS tickets,
       CAST(sum({q.gross()}) AS DECIMAL(30,2)) AS total_ttc
FROM s
WHERE user_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM cashiers c WHERE c.device_id = s.device_id AND c.id = s.user_id)
GROUP BY device_id, user_id
"""


def cashier_cancellation_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per store and cashier: the share of tickets and of amount that was
    cancelled.  Amounts add up without their sign, so that refunds do not
    offset sales; tickets without a cashier form a row of their own."""
    t = load_tables(spark, base)
    size = F.abs("mtt_total")
    per_ticket = t.ticket_lines.groupBy("device_id", F.col("mvm_caisse_id").alias("id")).agg(
        F.sum(size).alias("amount"), F.sum(F.when(cancels("is_annule"), size)).alias("line_cancelled")
    )
    void = cancels("is_annule")
    removed = F.when(void, F.col("amount")).otherwise(F.col("line_cancelled"))
    rates = (
        t.tickets.select("device_id", "id", "user_id", "is_annule")
        .join(per_ticket.hint("merge"), ["device_id", "id"], "left")
        .groupBy("device_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(void).alias("cancelled_tickets"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(30,4)").alias("amount"),
            F.coalesce(F.sum(removed), F.lit(0)).cast("decimal(30,4)").alias("cancelled_amount"),
        )
    )
    share = F.col("cancelled_amount").cast("double") / F.col("amount").cast("double")
    return with_cashier(rates, t.cashiers).select(
        "device_id",
        "user_id",
        "usr_nom",
        "tickets",
        "cancelled_tickets",
        (F.col("cancelled_tickets") / F.col("tickets")).alias("ticket_share"),
        "amount",
        "cancelled_amount",
        F.when(F.col("amount") > 0, share).alias("amount_share"),
    )


CASHIER_CANCELLATION_RATE_SQL = """
WITH l AS (SELECT device_id, mvm_caisse_id AS id, sum(abs(mtt_total)) AS amount,
                  sum(abs(mtt_total)) FILTER (WHERE is_annule <> 0) AS line_cancelled
           FROM ticket_lines GROUP BY ALL),
r AS (SELECT t.device_id, t.user_id, count(*) AS tickets, count(*) FILTER (WHERE t.is_annule <> 0) AS cancelled_tickets,
             CAST(coalesce(sum(l.amount), 0) AS DECIMAL(30,4)) AS amount,
             CAST(coalesce(sum(CASE WHEN t.is_annule <> 0 THEN l.amount ELSE l.line_cancelled END), 0) AS DECIMAL(30,4))
               AS cancelled_amount
      FROM tickets t LEFT JOIN l ON l.device_id = t.device_id AND l.id = t.id GROUP BY ALL)
SELECT r.device_id, r.user_id, c.login AS usr_nom, tickets, cancelled_tickets,
       CAST(cancelled_tickets AS DOUBLE) / tickets AS ticket_share, amount, cancelled_amount,
       CASE WHEN amount > 0 THEN CAST(cancelled_amount AS DOUBLE) / CAST(amount AS DOUBLE) END AS amount_share
FROM r LEFT JOIN cashiers c ON c.device_id = r.device_id AND c.id = r.user_id
"""


# --- hourly_sales_profile ----------------------------------------------------------


def hourly_sales_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per store and hour of day: exported lines, tickets and gross over the
    whole history."""
    t = load_tables(spark, base)
    sales = sale_lines(t.tickets, t.ticket_lines).withColumn("hour", F.hour("sale_time"))
    per_ticket = _lines_by_ticket(sales, ("device_id", "hour"))
    return per_ticket.groupBy("device_id", "hour").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ttc").cast(CENTS_SUM).alias("total_ttc"),
    )


HOURLY_SALES_PROFILE_SQL = f"""
WITH s AS ({q.sale_lines()})
SELECT device_id, CAST(hour(sale_time) AS INTEGER) AS hour, count(*) AS lines,
       count(DISTINCT ticket_id) AS tickets, CAST(sum({q.gross()}) AS DECIMAL(30,2)) AS total_ttc
FROM s GROUP BY ALL
"""


# --- data quality -------------------------------------------------------------------


def orphan_lines_report(spark: SparkSession, base: str) -> DataFrame:
    """Per till, ticket lines whose ticket header is missing in that till."""
    t = load_tables(spark, base)
    heads = t.tickets.select("device_id", F.col("id").alias("mvm_caisse_id"))
    orphans = t.ticket_lines.join(heads.hint("merge"), ["device_id", "mvm_caisse_id"], "left_anti")
    per_ticket = orphans.groupBy("device_id", "mvm_caisse_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mtt_total").alias("amount")
    )
    return per_ticket.groupBy("device_id").agg(
        F.sum("n").cast("bigint").alias("orphan_lines"),
        F.count(F.lit(1)).alias("orphan_tickets"),
        F.sum("amount").cast("decimal(28,4)").alias("orphan_amount"),
    )


ORPHAN_LINES_REPORT_SQL = """
SELECT device_id, count(*) AS orphan_lines, count(DISTINCT mvm_caisse_id) AS orphan_tickets,
       CAST(sum(mtt_total) AS DECIMAL(28,4)) AS orphan_amount
FROM ticket_lines l
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.device_id = l.device_id AND t.id = l.mvm_caisse_id)
GROUP BY device_id
"""


def empty_tickets_report(spark: SparkSession, base: str) -> DataFrame:
    """Ticket headers that have no lines in their till."""
    t = load_tables(spark, base)
    keys = t.ticket_lines.select("device_id", F.col("mvm_caisse_id").alias("id"))
    return t.tickets.join(keys.hint("merge"), ["device_id", "id"], "left_anti").select(
        "device_id", "id", "date_creation", "is_annule"
    )


EMPTY_TICKETS_REPORT_SQL = """
SELECT device_id, id, date_creation, is_annule FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM ticket_lines l WHERE l.device_id = t.device_id AND l.mvm_caisse_id = t.id)
"""


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Ticket positions stored more than once, exactly or with other values."""
    lines = load_tables(spark, base).ticket_lines
    key = ["device_id", "mvm_caisse_id", "idx_element"]
    # Grouping by every column treats nulls as equal, as the comparison must.
    distinct_rows = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy(*key)
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .withColumn("exact_copies", F.col("rows") - F.col("distinct_rows"))
    )


DUPLICATE_LINE_REPORT_SQL = """
SELECT device_id, mvm_caisse_id, idx_element, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies
FROM (SELECT device_id, mvm_caisse_id, idx_element, article_id, libelle, quantite, mtt_total, is_annule,
             count(*) AS copies FROM ticket_lines GROUP BY ALL)
GROUP BY device_id, mvm_caisse_id, idx_element HAVING sum(copies) > 1
"""


def cancellation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per store-day, the tickets and lines the cancel flags remove."""
    t = load_tables(spark, base)
    per_ticket = (
        t.ticket_lines.select(
            "device_id", F.col("mvm_caisse_id").alias("id"), "mtt_total", cancels("is_annule").alias("c")
        )
        .groupBy("device_id", "id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("c").alias("n_cancelled"),
            F.sum("mtt_total").alias("amount"),
            F.sum(F.when(F.col("c"), F.col("mtt_total"))).alias("amount_cancelled"),
        )
    )
    heads = t.tickets.where(F.col("date_creation").isNotNull()).select(
        "device_id", "id", F.to_date("date_creation").alias("business_date"), cancels("is_annule").alias("tc")
    )
    joined = heads.join(per_ticket.hint("merge"), ["device_id", "id"], "left")
    tc = F.col("tc")
    zero = F.lit(0)
    return joined.groupBy(*STORE_KEY).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(tc).alias("cancelled_tickets"),
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(tc, F.col("n"))), zero).cast("bigint").alias("lines_on_cancelled_tickets"),
        F.coalesce(F.sum(F.when(~tc, F.col("n_cancelled"))), zero).cast("bigint").alias("cancelled_lines"),
        F.coalesce(
            F.sum(F.when(tc, F.col("amount")).otherwise(F.col("amount_cancelled"))), zero
        ).cast("decimal(28,4)").alias("cancelled_amount"),
    )


CANCELLATION_SUMMARY_SQL = """
WITH h AS (
  SELECT device_id, id, CAST(date_creation AS DATE) AS business_date,
         (is_annule IS NOT NULL AND is_annule <> 0) AS tc
  FROM tickets WHERE date_creation IS NOT NULL
), x AS (
  SELECT h.device_id, h.id, h.business_date, h.tc, l.mtt_total,
         (l.is_annule IS NOT NULL AND l.is_annule <> 0) AS lc, l.mvm_caisse_id IS NOT NULL AS has_line
  FROM h LEFT JOIN ticket_lines l ON l.device_id = h.device_id AND l.mvm_caisse_id = h.id
)
SELECT device_id, business_date, count(DISTINCT id) AS tickets,
       count(DISTINCT id) FILTER (WHERE tc) AS cancelled_tickets,
       count(*) FILTER (WHERE has_line) AS lines,
       count(*) FILTER (WHERE has_line AND tc) AS lines_on_cancelled_tickets,
       count(*) FILTER (WHERE has_line AND lc AND NOT tc) AS cancelled_lines,
       CAST(coalesce(sum(mtt_total) FILTER (WHERE has_line AND (tc OR lc)), 0) AS DECIMAL(28,4))
         AS cancelled_amount
FROM x GROUP BY device_id, business_date
"""


def article_label_variants(spark: SparkSession, base: str) -> DataFrame:
    """Articles sold under more than one label, with their most used label."""
    lines = load_tables(spark, base).ticket_lines.where(F.col("libelle").isNotNull())
    labels = lines.groupBy("article_id", "libelle").agg(F.count(F.lit(1)).alias("n"))
    return (
        labels.groupBy("article_id")
        .agg(
            F.count(F.lit(1)).alias("labels"),
            F.sum("n").cast("bigint").alias("lines"),
            # Most rows first, then the smallest label in binary order.
            F.min_by("libelle", F.struct((-F.col("n")).alias("k"), F.col("libelle").alias("l"))).alias(
                "top_label"
            ),
        )
        .where(F.col("labels") >= 2)
    )


ARTICLE_LABEL_VARIANTS_SQL = """
WITH n AS (SELECT article_id, libelle, count(*) AS n FROM ticket_lines WHERE libelle IS NOT NULL GROUP BY ALL)
SELECT article_id, count(*) AS labels, CAST(sum(n) AS BIGINT) AS lines,
       first(libelle ORDER BY n DESC, libelle) AS top_label
FROM n GROUP BY article_id HAVING count(*) >= 2
"""


def top_articles_per_store(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling articles of each store by exported gross."""
    t = load_tables(spark, base)
    per_article = (
        sale_lines(t.tickets, t.ticket_lines)
        .groupBy("device_id", "article_id")
        .agg(
            F.sum(money.gross("mtt_total")).cast(CENTS_SUM).alias("gross"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    w = Window.partitionBy("device_id").orderBy(F.col("gross").desc(), F.col("article_id").asc())
    return (
        per_article.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("device_id", "rank", "article_id", "gross", "lines")
    )


TOP_ARTICLES_PER_STORE_SQL = f"""
WITH s AS ({q.sale_lines()}),
a AS (SELECT device_id, article_id, CAST(sum({q.gross()}) AS DECIMAL(30,2)) AS gross, count(*) AS lines
      FROM s GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY gross DESC, article_id) AS INTEGER) AS rank
      FROM a)
SELECT device_id, rank, article_id, gross, lines FROM r WHERE rank <= 10
"""


# --- sketches -----------------------------------------------------------------------


def approx_daily_distinct_articles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct articles sold per store and day.

    Counted exactly: a sketch's error is largest where store-days sell only a
    handful of articles (two articles sharing one HyperLogLog register read
    as one), while the exact count costs one partial-aggregated shuffle of
    distinct (store-day, article) pairs and a second small aggregation.
    """
    t = load_tables(spark, base)
    pairs = sale_lines(t.tickets, t.ticket_lines).select(*STORE_KEY, "article_id").distinct()
    return pairs.groupBy(*STORE_KEY).agg(F.count(F.lit(1)).alias("distinct_articles"))


APPROX_DAILY_DISTINCT_ARTICLES_SQL = f"""
SELECT device_id, business_date, count(DISTINCT article_id) AS distinct_articles
FROM ({q.sale_lines()}) GROUP BY device_id, business_date
"""


def ticket_value_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ticket totals per store and
    month (Greenwald-Khanna summaries, rank error about ``1/accuracy``)."""
    t = load_tables(spark, base)
    totals = (
        sale_lines(t.tickets, t.ticket_lines)
        .groupBy("device_id", "ticket_id", F.trunc("business_date", "month").alias("month"))
        .agg(F.sum("mtt_total").alias("total"))
    )
    # A quantile in cents is the smallest cent value whose share of tickets at
    # or below it reaches p: the chosen total rounded up, so that a total with
    # sub-cent digits keeps its rank.
    return totals.groupBy("device_id", "month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.ceil(F.percentile_approx("total", 0.5, accuracy), 2).cast(money.CENTS).alias("p50"),
        F.ceil(F.percentile_approx("total", 0.9, accuracy), 2).cast(money.CENTS).alias("p90"),
    )


def approx_top_articles(spark: SparkSession, base: str, k: int = 20, share: float = 0.01) -> DataFrame:
    """The chain-wide most frequent articles by exported line count.

    Counting per article is exact and cheap (map-side partial counts shrink
    every task's output to its distinct articles), so estimates carry no
    error.  Up to ``k`` articles holding at least ``share`` of all exported
    lines are listed, most frequent first.
    """
    t = load_tables(spark, base)
    sales = sale_lines(t.tickets, t.ticket_lines, require_time=False)
    # Stored: the total and the list both read the counts.
    counts = pin(sales.groupBy("article_id").agg(F.count(F.lit(1)).alias("est_lines")), "article-counts")
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return (
        counts.where(F.col("est_lines") >= F.lit(total * share))
        .orderBy(F.col("est_lines").desc(), F.col("article_id"))
        .limit(k)
        .select("article_id", "est_lines")
    )


APPROX_TOP_ARTICLES_SQL = f"""
WITH c AS (SELECT article_id, count(*) AS est_lines FROM ({q.sale_lines(require_time=False)}) GROUP BY article_id),
t AS (SELECT sum(est_lines) AS total FROM c)
SELECT article_id, est_lines FROM c, t WHERE est_lines >= t.total * 0.01
ORDER BY est_lines DESC, article_id LIMIT 20
"""


# --- ticket timing ------------------------------------------------------------------


def cross_day_edits(spark: SparkSession, base: str) -> DataFrame:
    """Tickets last changed on a later calendar day than they were rung."""
    tk = load_tables(spark, base).tickets
    created, updated = F.to_date("date_creation"), F.to_date("date_update")
    return tk.where(updated > created).select(
        "device_id",
        "id",
        created.alias("created_on"),
        updated.alias("updated_on"),
        F.datediff(updated, created).alias("days_later"),
        "is_annule",
    )


CROSS_DAY_EDITS_SQL = """
SELECT device_id, id, CAST(date_creation AS DATE) AS created_on, CAST(date_update AS DATE) AS updated_on,
       CAST(CAST(date_update AS DATE) - CAST(date_creation AS DATE) AS INTEGER) AS days_later, is_annule
FROM tickets WHERE CAST(date_update AS DATE) > CAST(date_creation AS DATE)
"""


def date_column_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Store-days whose export row count differs between dating sales by
    creation time and by update time."""
    t = load_tables(spark, base)
    heads = t.tickets.select(
        "device_id", F.col("id").alias("ticket_id"), "date_creation", "date_update", "is_annule"
    ).where(F.col("is_annule").isNull() | (F.col("is_annule") == 0))
    lines = t.ticket_lines.where(
        (F.col("is_annule").isNull() | (F.col("is_annule") == 0))
        & F.col("mtt_total").isNotNull()
        & (F.col("mtt_total") != 0)
    ).select("device_id", F.col("mvm_caisse_id").alias("ticket_id"))
    # One pass: each line counts once on its creation day, once on its update day.
    both = lines.join(heads.hint("merge"), ["device_id", "ticket_id"]).select(
        "device_id",
        F.explode(
            F.array(
                F.struct(F.to_date("date_creation").alias("d"), F.lit(1).alias("c"), F.lit(0).alias("u")),
                F.struct(F.to_date("date_update").alias("d"), F.lit(0).alias("c"), F.lit(1).alias("u")),
            )
        ).alias("e"),
    )
    return (
        both.where(F.col("e.d").isNotNull())
        .groupBy("device_id", F.col("e.d").alias("business_date"))
        .agg(F.sum("e.c").cast("bigint").alias("by_creation"), F.sum("e.u").cast("bigint").alias("by_update"))
        .where(F.col("by_creation") != F.col("by_update"))
    )


DATE_COLUMN_DIVERGENCE_SQL = f"""
WITH c AS (SELECT device_id, business_date, count(*) AS n FROM ({q.sale_lines('date_creation')}) GROUP BY ALL),
u AS (SELECT device_id, business_date, count(*) AS n FROM ({q.sale_lines('date_update')}) GROUP BY ALL)
SELECT coalesce(c.device_id, u.device_id) AS device_id, coalesce(c.business_date, u.business_date) AS business_date,
       coalesce(c.n, 0) AS by_creation, coalesce(u.n, 0) AS by_update
FROM c FULL OUTER JOIN u ON c.device_id = u.device_id AND c.business_date = u.business_date
WHERE coalesce(c.n, 0) <> coalesce(u.n, 0)
"""


def late_synced_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Tickets rung more than an hour before some lower-id ticket of the same
    till: the sign of an offline till syncing late."""
    tk = load_tables(spark, base).tickets.select("device_id", "id", "date_creation")
    with_prior = running_max_before(tk, ["device_id"], "id", "date_creation", "prior_max")
    return with_prior.where(
        F.col("date_creation").isNotNull()
        & (F.col("date_creation") + F.expr("INTERVAL 1 HOUR") < F.col("prior_max"))
    ).select(
        "device_id",
        "id",
        "date_creation",
        "prior_max",
        F.timestamp_diff("HOUR", F.col("date_creation"), F.col("prior_max")).cast("bigint").alias("lag_hours"),
    )


LATE_SYNCED_TICKETS_SQL = """
WITH p AS (
  SELECT device_id, id, date_creation,
         max(date_creation) OVER (PARTITION BY device_id ORDER BY id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM tickets
)
SELECT device_id, id, date_creation, prior_max,
       CAST(floor(epoch_us(prior_max - date_creation) / 3600000000) AS BIGINT) AS lag_hours
FROM p WHERE date_creation IS NOT NULL AND date_creation + INTERVAL 1 HOUR < prior_max
"""


def changed_store_days(tickets: DataFrame, since: datetime | str, until: datetime | str) -> DataFrame:
    """Store-days whose exports tickets changed in ``(since, until]`` affect."""
    lo = local_time(as_datetime(since))
    hi = local_time(as_datetime(until))
    changed = tickets.where(
        (F.col("date_update") > lo) & (F.col("date_update") <= hi) & F.col("date_creation").isNotNull()
    )
    return changed.groupBy("device_id", F.to_date("date_creation").alias("business_date")).agg(
        F.count(F.lit(1)).alias("changed_tickets"),
        F.count_if(cancels("is_annule")).alias("cancelled"),
    )


def ticket_change_capture(
    spark: SparkSession, base: str, since: datetime | str | None = None, until: datetime | str | None = None
) -> DataFrame:
    """Store-days touched by tickets changed in a window (default: the last
    seven days before the latest change), for incremental re-export."""
    tk = load_tables(spark, base).tickets
    if until is None:
        until = tk.agg(F.max("date_update")).first()[0] or datetime.min + timedelta(days=7)  # no ticket has changed
    if since is None:
        since = as_datetime(until) - timedelta(days=7)
    return changed_store_days(tk, since, until)


TICKET_CHANGE_CAPTURE_SQL = """
WITH w AS (SELECT max(date_update) AS hi FROM tickets)
SELECT device_id, CAST(date_creation AS DATE) AS business_date, count(*) AS changed_tickets,
       count(*) FILTER (WHERE is_annule IS NOT NULL AND is_annule <> 0) AS cancelled
FROM tickets, w
WHERE date_update > w.hi - INTERVAL 7 DAY AND date_update <= w.hi AND date_creation IS NOT NULL
GROUP BY ALL
"""


# --- forecast -------------------------------------------------------------------------


def daily_sales_forecast(
    spark: SparkSession, base: str, horizon: int = 14, half_life_weeks: float = 4, last_day: date | str | None = None
) -> DataFrame:
    """Forecast each store's exported gross for the next ``horizon`` days.

    The forecast for a day is the store's mean daily gross on the same weekday
    over its whole history, from its first sale to ``last_day`` (default: the
    latest sale day).  A day counts half as much for each ``half_life_weeks``
    that it lies back; days without sales count as zero.  Each store has its
    own VAT settings and sale-time column.
    """
    t = load_tables(spark, base)
    start, end = sale_day_span(t.tickets)
    end = as_date(last_day) if last_day is not None else end
    sales = sale_lines(t.tickets, t.ticket_lines, stores=t.stores, last_day=end, first_day=start)
    daily = pin(sales.groupBy(*STORE_KEY).agg(F.sum(money.gross("mtt_total")).alias("gross")), "daily-sales")
    opened = daily.groupBy("device_id").agg(F.min("business_date").alias("opened"))
    weight = F.pow(F.lit(0.5), F.floor(F.datediff(F.lit(end), "business_date") / 7) / half_life_weeks)
    history = (
        day_requests(t.stores, start, end)
        .join(opened, "device_id")
        .where(F.col("business_date") >= F.col("opened"))
        .join(daily, list(STORE_KEY), "left")
        .select("device_id", F.dayofweek("business_date").alias("dow"), F.coalesce("gross", F.lit(0)).cast("double").alias("gross"), weight.alias("weight"))
        .groupBy("device_id", "dow")
        .agg((F.sum(F.col("gross") * F.col("weight")) / F.sum("weight")).alias("mean_gross"), F.count(F.lit(1)).alias("basis_days"))
    )
    future = day_requests(t.stores, end + timedelta(days=1), end + timedelta(days=horizon)).select(
        "device_id",
        F.col("business_date").alias("forecast_date"),
        F.datediff("business_date", F.lit(end)).alias("horizon"),
        F.dayofweek("business_date").alias("dow"),
    )
    return future.join(history, ["device_id", "dow"], "left").select(
        "device_id",
        "forecast_date",
        "horizon",
        F.coalesce(F.col("mean_gross"), F.lit(0)).cast(money.CENTS).alias("forecast_gross"),
        F.coalesce(F.col("basis_days"), F.lit(0)).cast("bigint").alias("basis_days"),
    )


# --- VAT return and export manifest -----------------------------------------------------


def monthly_vat_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per store, month and VAT rate: exported lines and the sums of the
    rounded gross, net and VAT columns - the figures a VAT return needs.
    Each store at its own rate; sales dated by creation time."""
    t = load_tables(spark, base)
    sales = sale_lines(t.tickets, t.ticket_lines, stores=t.stores, store_dates=False).withColumn(
        "month", F.trunc("business_date", "month")
    )
    return sales.groupBy("device_id", "month", "vat_rate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(money.gross("mtt_total")).cast(CENTS_SUM).alias("total_ttc"),
        F.sum(money.net("mtt_total", F.col("vat_rate"))).cast(CENTS_SUM).alias("total_ht"),
        F.sum(money.vat("mtt_total", F.col("vat_rate"))).cast(CENTS_SUM).alias("total_tva"),
    )


MONTHLY_VAT_SUMMARY_SQL = f"""
WITH s AS ({q.sale_lines()}),
r AS (SELECT s.*, CAST(coalesce(st.vat_rate, 10) AS DECIMAL(7,4)) AS rate
      FROM s LEFT JOIN stores st ON st.device_id = s.device_id)
SELECT device_id, CAST(date_trunc('month', business_date) AS DATE) AS month, rate AS vat_rate,
       count(*) AS lines,
       CAST(sum({q.gross()}) AS DECIMAL(30,2)) AS total_ttc,
       CAST(sum({q.net(rate='rate')}) AS DECIMAL(30,2)) AS total_ht,
       CAST(sum({q.vat(rate='rate')}) AS DECIMAL(30,2)) AS total_tva
FROM r GROUP BY ALL
"""

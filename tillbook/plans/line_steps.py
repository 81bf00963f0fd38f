"""The single steps of an export, each runnable on its own over a snapshot.

These expose the filters, joins and column functions the export composes, so
a data team can inspect any one of them over whole tables: which tickets a
day filter keeps, which lines the cancel flags drop, what a line's VAT split
is at a given rate.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.timefmt import as_date, on_days, time_of_day
from tillbook.operators.sales import active, check_date_col, nonzero_amount, with_cashier
from tillbook.plans import sql_fragments as q
from tillbook.plans.defaults import LATEST_DAY_SQL, latest_sale_day
from tillbook.settings import DEFAULT_DATE_COL, DEFAULT_VAT_RATE
from tillbook.sources.tables import load_tables

LINE_ID = ("device_id", "mvm_caisse_id", "idx_element", "mtt_total")


# --- sale_day_filter / source_range_scan ----------------------------------------


def sale_day_filter(
    spark: SparkSession, base: str, day: date | str | None = None, date_col: str = DEFAULT_DATE_COL
) -> DataFrame:
    """Tickets whose sale time falls on ``day`` (default: the latest sale
    day), every store under its own ``device_id``."""
    t = load_tables(spark, base)
    check_date_col(t.tickets, date_col)
    d = as_date(day) if day is not None else latest_sale_day(t.tickets, date_col)
    return t.tickets.where(on_days(date_col, d, d)).select(
        "device_id", "id", F.col(date_col).alias("sale_time")
    )


SALE_DAY_FILTER_SQL = f"""
SELECT device_id, id, date_creation AS sale_time FROM tickets
WHERE CAST(date_creation AS DATE) = {LATEST_DAY_SQL}
"""


def range_scan(tickets: DataFrame, first_day: date | str, last_day: date | str, date_col: str) -> DataFrame:
    """Ticket headers whose ``date_col`` lies in a day range, typed as
    declared; the filter is pushed to the source."""
    check_date_col(tickets, date_col)
    first, last = as_date(first_day), as_date(last_day)
    if last < first:
        return tickets.where(F.lit(False))
    return tickets.where(on_days(date_col, first, last)).select(
        "device_id", "id", "date_creation", "date_update", "user_id", "is_annule"
    )


def source_range_scan(
    spark: SparkSession,
    base: str,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    date_col: str = DEFAULT_DATE_COL,
) -> DataFrame:
    """Ticket headers of a day range (default: the last 30 days of sales),
    validated against the schema before reading."""
    t = load_tables(spark, base)
    check_date_col(t.tickets, date_col)
    if first_day is None or last_day is None:
        last = latest_sale_day(t.tickets, date_col)
        first_day, last_day = date.fromordinal(last.toordinal() - 29), last
    return range_scan(t.tickets, first_day, last_day, date_col)


SOURCE_RANGE_SCAN_SQL = f"""
SELECT device_id, id, date_creation, date_update, user_id, is_annule FROM tickets
WHERE CAST(date_creation AS DATE) BETWEEN CAST({LATEST_DAY_SQL} - INTERVAL 29 DAY AS DATE) AND {LATEST_DAY_SQL}
"""


# --- flag and amount filters ------------------------------------------------------


def cancelled_ticket_filter(spark: SparkSession, base: str) -> DataFrame:
    """Tickets whose cancel flag is null or exactly 0."""
    t = load_tables(spark, base)
    return t.tickets.where(active("is_annule")).select("device_id", "id", "is_annule")


CANCELLED_TICKET_FILTER_SQL = """
SELECT device_id, id, is_annule FROM tickets WHERE is_annule IS NULL OR is_annule = 0
"""


def cancelled_line_filter(spark: SparkSession, base: str) -> DataFrame:
    """Ticket lines whose own cancel flag is null or exactly 0; copies stay."""
    return load_tables(spark, base).ticket_lines.where(active("is_annule"))


CANCELLED_LINE_FILTER_SQL = """
SELECT * FROM ticket_lines WHERE is_annule IS NULL OR is_annule = 0
"""


def zero_amount_filter(spark: SparkSession, base: str) -> DataFrame:
    """Ticket lines whose stored amount is present and not zero; refunds and
    sub-cent amounts stay."""
    return load_tables(spark, base).ticket_lines.where(nonzero_amount("mtt_total"))


ZERO_AMOUNT_FILTER_SQL = """
SELECT * FROM ticket_lines WHERE mtt_total IS NOT NULL AND mtt_total <> 0
"""


# --- joins ------------------------------------------------------------------------


def ticket_line_join(spark: SparkSession, base: str) -> DataFrame:
    """Each ticket line with its same-till ticket header; no filters."""
    t = load_tables(spark, base)
    lines = t.ticket_lines.select(
        "device_id", F.col("mvm_caisse_id").alias("ticket_id"), "idx_element", "article_id", "mtt_total"
    )
    heads = t.tickets.select(
        "device_id",
        F.col("id").alias("ticket_id"),
        "date_creation",
        "user_id",
        F.col("is_annule").alias("ticket_flag"),
    )
    return lines.join(heads.hint("merge"), ["device_id", "ticket_id"], "inner")


TICKET_LINE_JOIN_SQL = """
SELECT l.device_id, l.mvm_caisse_id AS ticket_id, l.idx_element, l.article_id, l.mtt_total,
       t.date_creation, t.user_id, t.is_annule AS ticket_flag
FROM ticket_lines l JOIN tickets t ON t.device_id = l.device_id AND t.id = l.mvm_caisse_id
"""


def cashier_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each ticket with its same-till cashier's login, null when unknown."""
    t = load_tables(spark, base)
    return with_cashier(t.tickets.select("device_id", "id", "user_id"), t.cashiers)


CASHIER_LOOKUP_SQL = """
SELECT t.device_id, t.id, t.user_id, c.login AS usr_nom
FROM tickets t LEFT JOIN cashiers c ON c.device_id = t.device_id AND c.id = t.user_id
"""


# --- column functions ---------------------------------------------------------------


def sale_time_of_day(spark: SparkSession, base: str, date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """Time of day of each ticket's sale time as the export prints it."""
    t = load_tables(spark, base)
    check_date_col(t.tickets, date_col)
    return t.tickets.where(F.col(date_col).isNotNull()).select(
        "device_id", "id", time_of_day(date_col).alias("vte_heure")
    )


SALE_TIME_OF_DAY_SQL = f"""
SELECT device_id, id, {q.time_of_day('date_creation')} AS vte_heure FROM tickets
WHERE date_creation IS NOT NULL
"""


def unit_price(spark: SparkSession, base: str) -> DataFrame:
    """Tax-included unit price of each line, rounded once to cents."""
    lines = load_tables(spark, base).ticket_lines
    return lines.select(
        "device_id", "mvm_caisse_id", "idx_element", "mtt_total", "quantite",
        money.unit_price("mtt_total", "quantite").alias("unit_price"),
    )


UNIT_PRICE_SQL = f"""
SELECT device_id, mvm_caisse_id, idx_element, mtt_total, quantite, {q.unit_price()} AS unit_price
FROM ticket_lines
"""


def gross_amount(spark: SparkSession, base: str) -> DataFrame:
    """Tax-included line amount rounded to cents."""
    lines = load_tables(spark, base).ticket_lines
    return lines.select(*LINE_ID, money.gross("mtt_total").alias("total_ttc"))


GROSS_AMOUNT_SQL = f"""
SELECT device_id, mvm_caisse_id, idx_element, mtt_total, {q.gross()} AS total_ttc FROM ticket_lines
"""


def net_amount(
    spark: SparkSession, base: str, vat_rate: Decimal | float | int | str = DEFAULT_VAT_RATE
) -> DataFrame:
    """Line amount with VAT removed at ``vat_rate`` percent, rounded once."""
    lines = load_tables(spark, base).ticket_lines
    return lines.select(*LINE_ID, money.net("mtt_total", money.rate_lit(vat_rate)).alias("total_ht"))


NET_AMOUNT_SQL = f"""
SELECT device_id, mvm_caisse_id, idx_element, mtt_total, {q.net()} AS total_ht FROM ticket_lines
"""


def vat_amount(
    spark: SparkSession, base: str, vat_rate: Decimal | float | int | str = DEFAULT_VAT_RATE
) -> DataFrame:
    """VAT part of each line at ``vat_rate`` percent, rounded once."""
    lines = load_tables(spark, base).ticket_lines
    return lines.select(*LINE_ID, money.vat("mtt_total", money.rate_lit(vat_rate)).alias("total_tva"))


VAT_AMOUNT_SQL = f"""
SELECT device_id, mvm_caisse_id, idx_element, mtt_total, {q.vat()} AS total_tva FROM ticket_lines
"""


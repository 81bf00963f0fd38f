"""Sale-line extraction: the relational core of every export.

An *exportable line* is a ticket line joined to the ticket of the same till
(``mvm_caisse_id = id``), where neither the ticket nor the line is cancelled
(flag null or 0), the unrounded amount is non-null and non-zero, and the
sale time is known.  Lines stored twice stay twice.

Plan shape: the ticket side is filtered first (cancel flag, sale-time range)
so date predicates reach the Parquet or JDBC scan; store settings are a
few-column projection of the stores table that the planner broadcasts by its
measured size; tickets and lines meet in one equi-join on
``(device_id, ticket_id)``.  That key spreads evenly even when one store holds
a large share of all tickets, because each ticket has only a handful of lines.
The cashier lookup is a left join on ``(device_id, user_id)`` against a table
with a few rows per store.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.timefmt import as_date, on_days, time_of_day
from tillbook.operators.numbering import number_in_parts
from tillbook.settings import DEFAULT_DATE_COL, DEFAULT_VAT_RATE, SALE_TIME_COLUMNS

# Export order within a store-day: sale time, ticket, position on the ticket,
# then the remaining line fields so that only exact copies still tie.
ORDER_COLUMNS = (
    "sale_time",
    "ticket_id",
    "idx_element",
    "article_id",
    "libelle",
    "quantite",
    "mtt_total",
)

STORE_KEY = ("device_id", "business_date")

# Most ticket rows a day-range extract broadcasts to the line scan; a row of
# the ticket side is about 60 bytes, so this stays near 60 MB per executor.
BROADCAST_TICKET_LIMIT = 1_000_000

# Lines that one task joins to their tickets, on average.  They take about 200 MB
# to sort, some thirty times their compressed size, by which the planner deals.
LINES_PER_TASK = 500_000


def active(flag: Column | str) -> Column:
    """A cancel flag lets its row through when it is null or exactly 0."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return f.isNull() | (f == 0)


def cancels(flag: Column | str) -> Column:
    """A cancel flag removes its row when it is non-null and not 0."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return f.isNotNull() & (f != 0)


def nonzero_amount(amount: Column | str = "mtt_total") -> Column:
    """The stored amount, before rounding, is present and not zero."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return a.isNotNull() & (a != 0)


def check_date_col(tickets: DataFrame, date_col: str) -> str:
    """Reject a sale-time column that is not a ticket time of ``tickets``."""
    if date_col not in SALE_TIME_COLUMNS:
        raise ValueError(f"date_col must be one of {SALE_TIME_COLUMNS}, got {date_col!r}")
    if date_col not in tickets.columns:
        raise ValueError(f"tickets have no column {date_col!r}")
    return date_col


def store_settings(stores: DataFrame) -> DataFrame:
    """Per-till export settings: VAT percent and sale-time column, defaulted."""
    return stores.select(
        "device_id",
        F.coalesce(F.col("vat_rate"), money.rate_lit(DEFAULT_VAT_RATE)).alias("store_rate"),
        F.when(F.col("date_col") == "date_update", F.lit("date_update"))
        .otherwise(F.lit(DEFAULT_DATE_COL))
        .alias("store_date_col"),
    )


def exportable_tickets(
    tickets: DataFrame,
    *,
    date_col: str = DEFAULT_DATE_COL,
    stores: DataFrame | None = None,
    store_dates: bool = True,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    require_time: bool = True,
) -> DataFrame:
    """Uncancelled tickets with a known sale time, optionally in a day range.

    With ``stores`` each till uses its own VAT rate and, when
    ``store_dates`` is true, its own sale-time column (defaults for tills
    missing from ``stores``); otherwise ``date_col`` and the rate given later
    apply to all.  Output columns: ``device_id, ticket_id, user_id,
    sale_time, business_date`` and, with ``stores``, ``store_rate``.  With
    ``require_time`` false, tickets without a sale time stay (with a null
    ``business_date``).
    """
    first = as_date(first_day) if first_day is not None else None
    last = as_date(last_day) if last_day is not None else None
    t = tickets.where(active("is_annule"))
    if stores is not None and not store_dates:
        check_date_col(tickets, date_col)
        if first is not None:
            t = t.where(on_days(date_col, first, last))
        t = t.join(store_settings(stores), "device_id", "left").select(
            "device_id",
            F.col("id").alias("ticket_id"),
            "user_id",
            F.col(date_col).alias("sale_time"),
            F.coalesce(F.col("store_rate"), money.rate_lit(DEFAULT_VAT_RATE)).alias("store_rate"),
        )
    elif stores is None:
        check_date_col(tickets, date_col)
        if first is not None:
            t = t.where(on_days(date_col, first, last))
        t = t.select(
            "device_id",
            F.col("id").alias("ticket_id"),
            "user_id",
            F.col(date_col).alias("sale_time"),
        )
    else:
        if first is not None:
            # Either ticket time may date the sale; this coarse filter is what
            # reaches the scan, the exact per-store choice follows the join.
            t = t.where(on_days("date_creation", first, last) | on_days("date_update", first, last))
        t = t.join(store_settings(stores), "device_id", "left").select(
            "device_id",
            F.col("id").alias("ticket_id"),
            "user_id",
            F.when(F.col("store_date_col") == "date_update", F.col("date_update"))
            .otherwise(F.col("date_creation"))
            .alias("sale_time"),
            F.coalesce(F.col("store_rate"), money.rate_lit(DEFAULT_VAT_RATE)).alias("store_rate"),
        )
        if first is not None:
            t = t.where(on_days("sale_time", first, last))
    if require_time:
        t = t.where(F.col("sale_time").isNotNull())
    return t.withColumn("business_date", F.to_date("sale_time"))


def exportable_line_items(lines: DataFrame) -> DataFrame:
    """Uncancelled lines with a non-zero amount, keyed by ``ticket_id``."""
    return lines.where(active("is_annule") & nonzero_amount("mtt_total")).select(
        "device_id",
        F.col("mvm_caisse_id").alias("ticket_id"),
        "idx_element",
        "article_id",
        "libelle",
        "quantite",
        "mtt_total",
    )


def sale_lines(
    tickets: DataFrame,
    lines: DataFrame,
    cashiers: DataFrame | None = None,
    *,
    vat_rate: Decimal | float | int | str = DEFAULT_VAT_RATE,
    date_col: str = DEFAULT_DATE_COL,
    stores: DataFrame | None = None,
    store_dates: bool = True,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    require_time: bool = True,
    store_days: DataFrame | None = None,
) -> DataFrame:
    """Every exportable line with its ticket, sale time and VAT rate.

    With ``store_days`` (``device_id, business_date``) only the sales of these;
    the tickets of all others leave before they meet any line.

    Columns: ``device_id, business_date, ticket_id, idx_element, article_id,
    libelle, quantite, mtt_total, sale_time, user_id, vat_rate`` and, when
    ``cashiers`` is given, ``usr_nom`` (the same-till cashier's login or null).
    """
    t = exportable_tickets(
        tickets,
        date_col=date_col,
        stores=stores,
        store_dates=store_dates,
        first_day=first_day,
        last_day=last_day,
        require_time=require_time,
    )
    if store_days is not None:
        t = t.join(store_days.select(*STORE_KEY), list(STORE_KEY), "left_semi").select(*t.columns)
    if cashiers is not None:
        # Looked up per ticket, before the ticket-line join: tickets are a few
        # times fewer than lines, and the big join stays on the ticket key.
        t = with_cashier(t, cashiers)
    if first_day is not None and not lines.isStreaming:
        t, lines = meet_few_tickets(t, lines)
    else:
        t, lines = meet_all_tickets(t, lines)
    rate = F.col("store_rate") if stores is not None else money.rate_lit(vat_rate)
    return exportable_line_items(lines).join(t, ["device_id", "ticket_id"], "inner").withColumn(
        "vat_rate", rate.cast(money.RATE)
    )


def meet_few_tickets(
    tickets: DataFrame, lines: DataFrame, limit: int = BROADCAST_TICKET_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Choose how the tickets of a day range meet all lines.

    Lines carry no date, but ticket ids rise with time within a till: only
    lines within the tickets' lowest and highest id are read, a filter that
    reaches the scan.  Up to ``limit`` counted tickets are broadcast and the
    lines are joined where they lie, without a shuffle.  Otherwise both sides
    are shuffled on ``(device_id, ticket_id)`` into a sort-merge join, which
    spills instead of failing when partitions grow - never a broadcast chosen
    from a compressed file size.
    """
    seen = tickets.agg(F.count(F.lit(1)).alias("n"), F.min("ticket_id").alias("low"), F.max("ticket_id").alias("high")).first()
    near = lines.where(F.col("mvm_caisse_id").between(F.lit(seen["low"]).cast("bigint"), F.lit(seen["high"]).cast("bigint")))
    return (F.broadcast(tickets), near) if seen["n"] <= limit else meet_all_tickets(tickets, near, lines)


def meet_all_tickets(tickets: DataFrame, lines: DataFrame, counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deal tickets and lines by ticket into tasks for a sort-merge join.

    The number of tasks grows with the lines, so that each sorts a bounded number
    of rows.  ``counted`` are lines to count instead, such as the whole table, of
    which only file footers are read.
    """
    if lines.isStreaming:
        return tickets.hint("merge"), lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-(lines if counted is None else counted).count() // LINES_PER_TASK))
    return tickets.repartition(tasks, "device_id", "ticket_id").hint("merge"), lines.repartition(tasks, "device_id", "mvm_caisse_id")


def with_cashier(df: DataFrame, cashiers: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Left-join the same-till cashier's login as ``usr_nom``.

    A null or unknown cashier keeps the row with a null name.  Cashier ids
    are unique within a till, so no row is repeated.
    """
    c = cashiers.select(
        F.col("device_id").alias("_c_device"),
        F.col("id").alias("_c_id"),
        F.col("login").alias("usr_nom"),
    )
    cond = (F.col("device_id") == F.col("_c_device")) & (F.col(user_col) == F.col("_c_id"))
    return df.join(c, cond, "left").drop("_c_device", "_c_id")


def export_columns(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eleven export columns (plus ``keep``) of a ``sale_lines`` frame
    that carries ``usr_nom``."""
    rate = F.col("vat_rate")
    return sales.select(
        *keep,
        F.col("article_id").alias("ART_ID"),
        F.col("sale_time").alias("VTE_DATE_HEURE"),
        time_of_day("sale_time").alias("VTE_HEURE"),
        F.col("libelle").alias("ART_LIBELLE"),
        F.col("quantite").alias("VTE_QUANTITE"),
        money.unit_price("mtt_total", "quantite").alias("VTE_PRIX_DE_VENTE"),
        money.gross("mtt_total").alias("TOTAL_TTC"),
        money.net("mtt_total", rate).alias("TOTAL_HT"),
        money.vat("mtt_total", rate).alias("TOTAL_TVA"),
        F.col("ticket_id").alias("VTE_ORDRE"),
        F.col("usr_nom").alias("USR_NOM"),
    )


def order_columns() -> list[Column]:
    """Export order, ascending with nulls first."""
    return [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]


def number_lines(sales: DataFrame) -> DataFrame:
    """Add ``position``, the place of each line in its store-day's export."""
    return number_in_parts(sales, STORE_KEY, ("device_id", "ticket_id"), ORDER_COLUMNS[:2], ORDER_COLUMNS[2:])

"""Run parameters derived from a snapshot when the caller gives none.

A job run against a snapshot without explicit dates works on the snapshot's
own period: the latest business day present, the day after it as the run
date, or the whole span of sale days.  Each is one small aggregate over the
ticket times.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sale_day_span(tickets: DataFrame, date_col: str = "date_creation") -> tuple[date, date]:
    """First and last calendar day of ``date_col`` among tickets."""
    row = tickets.select(
        F.min(F.to_date(date_col)).alias("first"), F.max(F.to_date(date_col)).alias("last")
    ).first()
    if row is None or row["first"] is None:
        raise ValueError("tickets hold no sale time to derive a period from")
    return row["first"], row["last"]


def latest_sale_day(tickets: DataFrame, date_col: str = "date_creation") -> date:
    """Latest calendar day of ``date_col`` among tickets."""
    return sale_day_span(tickets, date_col)[1]


def next_run_date(tickets: DataFrame, date_col: str = "date_creation") -> date:
    """The morning after the latest sale day: the run date of a nightly job
    that has just seen the whole snapshot."""
    return latest_sale_day(tickets, date_col) + timedelta(days=1)


# The same defaults as DuckDB scalar subqueries, for reference SQL.
LATEST_DAY_SQL = "(SELECT max(CAST(date_creation AS DATE)) FROM tickets)"
FIRST_DAY_SQL = "(SELECT min(CAST(date_creation AS DATE)) FROM tickets)"
RUN_DATE_SQL = f"CAST({LATEST_DAY_SQL} + INTERVAL 1 DAY AS DATE)"

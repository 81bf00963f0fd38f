"""Plan shape: filters reach the scan, columns are pruned, one scan per table."""

from __future__ import annotations

import contextlib
import io
import os
import re

from conftest import data_dir
from tillbook.plans import reports
from tillbook.sources.tables import load_tables
from tillbook.operators.sales import sale_lines


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan: str, table: str) -> list[str]:
    """The formatted plan's scan sections that read ``table``."""
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    return [s for s in sections if "Scan parquet" in s.split("\n")[0] and f"/{table}.parquet]" in s]


def test_day_filter_reaches_the_ticket_scan(spark):
    t = load_tables(spark, os.path.join(data_dir(), "sf0.001"))
    df = sale_lines(t.tickets, t.ticket_lines, first_day="2025-03-01", last_day="2025-03-31")
    (ticket_scan,) = scans(plan_text(df), "tickets")
    pushed = re.search(r"PushedFilters: \[(.*?)\]", ticket_scan).group(1)
    assert "GreaterThanOrEqual(date_creation" in pushed and "LessThan(date_creation" in pushed


def test_reports_read_only_needed_columns(spark):
    base = os.path.join(data_dir(), "sf0.001")
    (line_scan,) = scans(plan_text(reports.hourly_sales_profile(spark, base)), "ticket_lines")
    schema = re.search(r"ReadSchema: struct<(.*?)>", line_scan).group(1)
    assert "libelle" not in schema and "quantite" not in schema and "mtt_total" in schema


def test_backfill_scans_each_table_once(spark):
    base = os.path.join(data_dir(), "sf0.001")
    t = load_tables(spark, base)
    lines = sale_lines(t.tickets, t.ticket_lines, t.cashiers, first_day="2025-06-01", last_day="2025-06-30")
    p = plan_text(lines)
    assert len(scans(p, "tickets")) == 1 and len(scans(p, "ticket_lines")) == 1


def test_ticket_line_join_strategy(spark):
    t = load_tables(spark, os.path.join(data_dir(), "sf0.001"))
    day = plan_text(sale_lines(t.tickets, t.ticket_lines, first_day="2025-06-01", last_day="2025-06-01"))
    history = plan_text(sale_lines(t.tickets, t.ticket_lines))
    # A counted day range broadcasts its few tickets; the whole history never
    # broadcasts either big side.
    assert "BroadcastHashJoin Inner" in day
    assert "SortMergeJoin Inner" in history and "BroadcastHashJoin Inner" not in history


def test_day_extract_reads_only_lines_near_its_tickets(spark):
    t = load_tables(spark, os.path.join(data_dir(), "sf0.001"))
    df = sale_lines(t.tickets, t.ticket_lines, first_day="2025-06-01", last_day="2025-06-01")
    (line_scan,) = scans(plan_text(df), "ticket_lines")
    pushed = re.search(r"PushedFilters: \[(.*?)\]\n", line_scan).group(1)
    assert "GreaterThanOrEqual(mvm_caisse_id" in pushed and "LessThanOrEqual(mvm_caisse_id" in pushed

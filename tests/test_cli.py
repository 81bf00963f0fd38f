"""Command-line runs over a small snapshot."""

from __future__ import annotations

import os
import tempfile

from fixtures import as_stores, write_snapshot
from tillbook.cli import main


def test_date_run_prints_one_line_per_store_and_fails_when_not_sent(spark, capsys):
    base = write_snapshot(spark, tempfile.mkdtemp(prefix="tillbook-cli-"), as_stores(spark, ("store-0", "store-1")))
    out = os.path.join(tempfile.mkdtemp(prefix="tillbook-cli-"), "exports")
    status = main(["--snapshot", base, "--out", out, "date", "2024-03-01"], spark=spark)
    lines = capsys.readouterr().out.strip().splitlines()
    assert status == 1  # a dry run records every upload as not sent
    assert len(lines) == 2
    assert all(line.startswith("[store-") and "2024-03-01: rows=7 upload=FAILED (dry run:" in line for line in lines)


def test_reconcile_prints_reports(spark, capsys):
    base = write_snapshot(spark, tempfile.mkdtemp(prefix="tillbook-cli-"), as_stores(spark))
    status = main(["--snapshot", base, "reconcile", "--run-date", "2024-03-02", "--days", "3"], spark=spark)
    out = capsys.readouterr().out.strip().splitlines()
    assert status == 1
    assert out[0] == "[store-0]" and out[1] == "reconcile: ok=0 failed=3"
    assert [line[:10] for line in out[2:]] == ["2024-03-01", "2024-02-29", "2024-02-28"]

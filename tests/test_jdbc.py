"""JDBC source against an in-memory Derby database (no server, no port)."""

from __future__ import annotations

import contextlib
import io
import uuid
from datetime import datetime

from pyspark.sql import types as T

from fixtures import TICKETS, as_stores
from tillbook.sources import jdbc


# Derby reserves the word USER, so the test database names that table differently.
NAMES = {**jdbc.TILL_TABLES, "cashiers": ("till_user", "id")}


def _derby_url() -> str:
    return f"jdbc:derby:memory:till{uuid.uuid4().hex[:8]};create=true"


def _load_till(spark, url: str, tables) -> None:
    for name, (table, _) in NAMES.items():
        tables[name].drop("device_id").write.jdbc(url, table, mode="overwrite")


def test_range_is_pushed_into_the_query(spark):
    t = as_stores(spark)
    url = _derby_url()
    _load_till(spark, url, t)
    df = jdbc.ticket_range(spark, {"store-0": url}, "2024-03-01", "2024-03-01")
    assert sorted(r["id"] for r in df.collect()) == sorted(
        r[0] for r in TICKETS if r[1] is not None and r[1].date() == datetime(2024, 3, 1).date()
    )
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    assert "date_creation" in out.getvalue().split("PushedFilters")[1].split("\n")[0]


def test_boolean_cancel_flags_become_integers(spark):
    url = _derby_url()
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("date_creation", T.TimestampNTZType()),
            T.StructField("date_update", T.TimestampNTZType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("is_annule", T.BooleanType()),
        ]
    )
    rows = [(1, datetime(2024, 3, 1), None, None, True), (2, datetime(2024, 3, 1), None, None, False), (3, None, None, None, None)]
    spark.createDataFrame(rows, schema).write.jdbc(url, "caisse_mouvement", mode="overwrite")
    got = {r["id"]: r["is_annule"] for r in jdbc.read_till_table(spark, url, "t", "tickets").collect()}
    assert got == {1: 1, 2: 0, 3: None}

"""Typed readers for the till tables.

Each till keeps its own ticket database; the landed snapshots hold those
databases side by side with ``device_id`` naming the till.  Reading always
goes through the declared schema below, so a snapshot whose Parquet types
drifted fails loudly instead of changing money arithmetic silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillbook.session import ship_library

SCHEMAS: dict[str, T.StructType] = {
    "stores": T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("store_name", T.StringType()),
            T.StructField("schedule", T.StringType()),
            T.StructField("vat_rate", T.DecimalType(7, 4)),
            T.StructField("date_col", T.StringType()),
            T.StructField("upload_url", T.StringType()),
            T.StructField("api_key", T.StringType()),
            T.StructField("upload_field", T.StringType()),
            T.StructField("upload_timeout_s", T.IntegerType()),
        ]
    ),
    "cashiers": T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("login", T.StringType()),
        ]
    ),
    "tickets": T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("date_creation", T.TimestampNTZType()),
            T.StructField("date_update", T.TimestampNTZType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("is_annule", T.IntegerType()),
        ]
    ),
    "ticket_lines": T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("mvm_caisse_id", T.LongType()),
            T.StructField("idx_element", T.IntegerType()),
            T.StructField("article_id", T.LongType()),
            T.StructField("libelle", T.StringType()),
            T.StructField("quantite", T.DecimalType(12, 3)),
            T.StructField("mtt_total", T.DecimalType(18, 4)),
            T.StructField("is_annule", T.IntegerType()),
        ]
    ),
    "commands": T.StructType(
        [
            T.StructField("request_id", T.StringType()),
            T.StructField("topic", T.StringType()),
            T.StructField("payload", T.BinaryType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
    "outcomes": T.StructType(
        [
            T.StructField("request_id", T.StringType()),
            T.StructField("device_id", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("business_date", T.DateType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("export_error", T.StringType()),
            T.StructField("upload_error", T.StringType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("finished_at", T.TimestampNTZType()),
        ]
    ),
    "delivered_lines": T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("business_date", T.DateType()),
            T.StructField("ticket_id", T.LongType()),
            T.StructField("article_id", T.LongType()),
            T.StructField("quantite", T.DecimalType(12, 3)),
            T.StructField("total_ttc", T.DecimalType(20, 2)),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a snapshot folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one till table from a snapshot folder with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown till table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The till tables of one snapshot folder, read lazily by attribute."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Open a snapshot folder holding stores, cashiers, tickets, ticket_lines,
    commands, outcomes and delivered_lines."""
    ship_library(spark)
    return Tables(spark, base)

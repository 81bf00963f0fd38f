"""Reading the till databases directly over JDBC.

Each till runs its own database with three tables: ticket headers, ticket
lines and user accounts.  This reader maps them onto the declared schemas of
``tickets``, ``ticket_lines`` and ``cashiers``, adds the till's ``device_id``
and leaves filtering to Spark's JDBC source, which pushes simple predicates
(``is_annule IS NULL OR is_annule = 0``, timestamp ranges) into the database
query.  Large tables are read in parallel slices of their integer key.

Some drivers present tiny-int cancel flags as booleans; they are normalised to
integers here (true = 1), so the export's flag rule applies unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.timefmt import as_date, on_days
from tillbook.operators.sales import check_date_col
from tillbook.sources.tables import SCHEMAS

# Table names inside each till database, and the key used to slice reads.
TILL_TABLES = {
    "tickets": ("caisse_mouvement", "id"),
    "ticket_lines": ("caisse_mouvement_article", "mvm_caisse_id"),
    "cashiers": ("user", "id"),
}


def _typed(df: DataFrame, name: str, device_id: str) -> DataFrame:
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name == "device_id":
            cols.append(F.lit(device_id).alias("device_id"))
            continue
        source = F.col(field.name)
        if field.name == "is_annule" and isinstance(df.schema[field.name].dataType, T.BooleanType):
            source = source.cast("int")
        cols.append(source.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_till_table(
    spark: SparkSession,
    url: str,
    device_id: str,
    name: str,
    *,
    properties: Mapping[str, str] | None = None,
    slices: int = 1,
    table_names: Mapping[str, tuple[str, str]] = TILL_TABLES,
) -> DataFrame:
    """One till table read over JDBC into the declared schema of ``name``.

    With ``slices`` above 1 the read is split into that many key ranges
    between the key's minimum and maximum (one small bounds query first).
    """
    table, key = table_names[name]
    options = {"url": url, "dbtable": table, "preferTimestampNTZ": "true", **(properties or {})}
    reader = spark.read.format("jdbc").options(**options)
    if slices > 1:
        bounds = (
            spark.read.format("jdbc")
            .options(**options)
            .option("pushDownAggregate", "true")
            .load()
            .agg(F.min(key), F.max(key))
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            reader = reader.options(
                partitionColumn=key,
                lowerBound=str(int(bounds[0])),
                upperBound=str(int(bounds[1]) + 1),
                numPartitions=str(slices),
            )
    return _typed(reader.load(), name, device_id)


def read_tills(
    spark: SparkSession,
    tills: Mapping[str, str],
    name: str,
    *,
    properties: Mapping[str, str] | None = None,
    slices: int = 1,
    table_names: Mapping[str, tuple[str, str]] = TILL_TABLES,
) -> DataFrame:
    """The same table of many tills (``device_id -> JDBC url``), side by side."""
    frames = [
        read_till_table(spark, url, dev, name, properties=properties, slices=slices, table_names=table_names)
        for dev, url in tills.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ticket_range(
    spark: SparkSession,
    tills: Mapping[str, str],
    first_day: date | str,
    last_day: date | str,
    date_col: str = "date_creation",
    *,
    properties: Mapping[str, str] | None = None,
    slices: int = 1,
) -> DataFrame:
    """Ticket headers of a day range from the till databases, typed as
    declared; the range is pushed into each database query."""
    heads = read_tills(spark, tills, "tickets", properties=properties, slices=slices)
    check_date_col(heads, date_col)
    first, last = as_date(first_day), as_date(last_day)
    if last < first:
        return heads.where(F.lit(False))
    return heads.where(on_days(date_col, first, last))

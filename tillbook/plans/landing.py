"""The tills' own databases, landed as one chain-wide snapshot.

Each landing stores what the tills hold now as a new version of three tables.
A manifest tells which version counts for each till, and one rename switches it
for all tills that could be read.  The others keep their earlier rows.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import pin
from tillbook.sinks.store_days import manifest, switch
from tillbook.sources.tables import SCHEMAS
from tillbook.sources.till_files import TABLES, read_till_files, till_ids

KEY = ("device_id",)


def read_landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """The current rows of a landed table, typed as declared."""
    current = manifest(spark, landing_dir, key=KEY)
    versions = [row["version"] for row in current.select("version").distinct().collect()]  # one for each landing that still counts
    if not versions:
        return spark.createDataFrame([], SCHEMAS[table])
    root = f"{landing_dir}/{table}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
    rows = spark.read.schema(f"{columns}, version string").option("basePath", root).parquet(*[f"{root}/version={v}" for v in versions])
    return rows.join(F.broadcast(current) if current.count() <= 1_000_000 else current, ["device_id", "version"], "left_semi").select(*SCHEMAS[table].fieldNames())


def land_tills(spark: SparkSession, tills_dir: str, landing_dir: str, days: tuple[date, date] | None = None) -> DataFrame:
    """Lands every till of ``tills_dir``; returns ``device_id`` and ``read_error``
    of those that couldn't be read.

    A till's landed rows are replaced as a whole.  With ``days`` only the tickets
    of that range and their lines are landed, so give ranges a ``landing_dir`` of
    their own where the full history must stay.
    """
    version = uuid.uuid4().hex
    failed = []
    for table in TABLES:
        path = f"{landing_dir}/{table}/version={version}"
        scan = read_till_files(spark, tills_dir, table, days)
        scan.write.parquet(path)
        failed.append(spark.read.schema(scan.schema).parquet(path).where("read_error is not null").select("device_id", "read_error"))
    errors = pin(reduce(DataFrame.unionByName, failed).groupBy("device_id").agg(F.min("read_error").alias("read_error")), "unread-tills")
    tills = spark.createDataFrame([(one,) for one in till_ids(tills_dir)], "device_id string")
    switch(tills.join(errors, "device_id", "left_anti"), landing_dir, version, KEY)
    return errors


def landed_account(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed till: its rows of each table, the first sale, the last change and
    the amount of all its lines."""
    tickets, lines, cashiers = (read_landed(spark, landing_dir, table).groupBy("device_id") for table in TABLES)
    n = F.count(F.lit(1))
    account = manifest(spark, landing_dir, key=KEY).select("device_id")
    for part in (
        tickets.agg(n.alias("tickets"), F.min("date_creation").alias("first_sale"), F.max("date_update").alias("last_change")),
        lines.agg(n.alias("lines"), F.sum("mtt_total").alias("amount")),
        cashiers.agg(n.alias("cashiers")),
    ):
        account = account.join(part, "device_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("tickets", "lines", "cashiers")]
    return account.select("device_id", *counts, "first_sale", "last_change", F.coalesce("amount", F.lit(0)).cast("decimal(28,4)").alias("amount"))

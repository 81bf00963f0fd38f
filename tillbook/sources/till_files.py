"""All tills' own database files as one source.

A till keeps its tickets, lines and accounts in an SQLite file.  One scan reads
a table of every till: small files share a task, and a large file is read by
several tasks, each with a range of its rows.  A range of days is selected inside
each database, so that other tickets and their lines never leave it.

A till that can't be read doesn't stop the others: it gives a row of nulls with
the reason in ``read_error``, maybe beside some of its rows.
"""

from __future__ import annotations

import os
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from datetime import date, timedelta
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tillbook.session import ship_library
from tillbook.sources.tables import SCHEMAS

TABLES = ("tickets", "ticket_lines", "cashiers")
SUFFIX = ".sqlite"
#: Bytes of database files that a task reads, unless the option task_bytes says otherwise.
TASK_BYTES = 128 * 2**20
#: Small files that share a task, at most.
TASK_FILES = 200
BATCH_ROWS = 20_000
ARROW = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.TimestampNTZType: pa.timestamp("us")}


def local_path(folder: str) -> str:
    """The folder as Python sees it; it must be mounted on all machines."""
    return urlparse(folder).path if folder.startswith("file:") else folder


def till_file(folder: str, device_id: str) -> str:
    return os.path.join(local_path(folder), quote(device_id, safe="") + SUFFIX)


def till_ids(folder: str) -> list[str]:
    """The tills that have a database file in the folder."""
    return sorted(unquote(name.removesuffix(SUFFIX)) for name in os.listdir(local_path(folder)) if name.endswith(SUFFIX))


def _open(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    return pa.decimal128(kind.precision, kind.scale) if isinstance(kind, T.DecimalType) else ARROW[type(kind)]


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.table = options["path"], options["table"]
        self.days = (options["first_day"], options["last_day"]) if "first_day" in options else None
        self.fields = SCHEMAS[self.table].fields[1:]
        self.task_bytes = int(options.get("task_bytes", TASK_BYTES))

    def _ranges(self, path: str) -> list[tuple[int | None, int | None]]:
        """Row ranges of a file: a single open one, unless the file is large."""
        parts = -(-os.path.getsize(path) // self.task_bytes)
        if parts > 1:
            try:
                with closing(_open(path)) as till:
                    low, high = till.execute(f"SELECT min(rowid), max(rowid) FROM {self.table}").fetchone()
            except sqlite3.Error:  # reported by the task that reads the file
                low = None
            if low is not None:
                step = -(-(high - low + 1) // parts)
                return [(start, start + step) for start in range(low, high + 1, step)]
        return [(None, None)]

    def partitions(self) -> list[InputPartition]:
        tasks, shared, size = [], [], 0
        for device_id in till_ids(self.folder):
            path = till_file(self.folder, device_id)
            ranges = self._ranges(path)
            if len(ranges) > 1:
                tasks += [[(device_id, path, *one)] for one in ranges]
                continue
            if shared and (size + os.path.getsize(path) > self.task_bytes or len(shared) == TASK_FILES):
                tasks.append(shared)
                shared, size = [], 0
            shared.append((device_id, path, None, None))
            size += os.path.getsize(path)
        return [InputPartition(one) for one in [*tasks, shared] if one] or [InputPartition([])]

    def _query(self, low: int | None, high: int | None) -> tuple[str, list]:
        # Text keeps every digit of amounts and times, whatever type the till stored.
        names = ", ".join(f.name if isinstance(f.dataType, (T.LongType, T.IntegerType)) else f"CAST({f.name} AS TEXT)" for f in self.fields)
        where, values = [], []
        if low is not None:
            where, values = ["rowid >= ? AND rowid < ?"], [low, high]
        if self.days and self.table != "cashiers":
            chosen = "date_creation >= ? AND date_creation < ?"
            where.append(chosen if self.table == "tickets" else f"mvm_caisse_id IN (SELECT id FROM tickets WHERE {chosen})")
            values += [self.days[0], str(date.fromisoformat(self.days[1]) + timedelta(days=1))]
        return f"SELECT {names} FROM {self.table}" + (" WHERE " + " AND ".join(where) if where else ""), values

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        types = [_arrow_type(f.dataType) for f in self.fields]
        names = ["device_id", *(f.name for f in self.fields), "read_error"]
        for device_id, path, low, high in partition.value:
            try:
                with closing(_open(path)) as till:
                    rows = till.execute(*self._query(low, high))
                    while batch := rows.fetchmany(BATCH_ROWS):
                        columns = [pa.array(values, kind if pa.types.is_integer(kind) else pa.string()).cast(kind) for values, kind in zip(zip(*batch), types)]
                        yield pa.record_batch([pa.array([device_id] * len(batch)), *columns, pa.nulls(len(batch), pa.string())], names)
            except (sqlite3.Error, pa.ArrowException, OverflowError, UnicodeError) as error:
                yield pa.record_batch([pa.array([device_id]), *(pa.nulls(1, kind) for kind in types), pa.array([f"{self.table}: {error}"])], names)


class TillFiles(DataSource):
    """Options: ``path``, the folder of the files; ``table``; and for tickets of a
    range of days by creation, with their lines, ``first_day`` and ``last_day``."""

    @classmethod
    def name(cls) -> str:
        return "till_files"

    def schema(self) -> T.StructType:
        return T.StructType([*SCHEMAS[self.options["table"]].fields, T.StructField("read_error", T.StringType())])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(dict(self.options))


def read_till_files(spark: SparkSession, folder: str, table: str, days: tuple[date, date] | None = None, task_bytes: int = TASK_BYTES) -> DataFrame:
    """One table of all tills, with ``read_error`` beside its columns."""
    ship_library(spark)
    spark.dataSource.register(TillFiles)
    options = {"first_day": str(days[0]), "last_day": str(days[1])} if days else {}
    return spark.read.format("till_files").options(table=table, task_bytes=task_bytes, **options).load(folder)

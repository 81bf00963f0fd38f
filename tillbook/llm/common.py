"""Helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import ship_library

#: Runs of anything but ASCII white space (tab to carriage return, and space).
WORD = re.compile(r"[^\x20\x09-\x0D]+")

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)
_TO_LOWER_BLANK = bytes.maketrans(_UPPER + b"\t\n\v\f\r", _LOWER + b"     ")


def lower_ascii(text: str, blank: bool = False) -> str:
    """Lower-cases A-Z only; with ``blank``, tabs and line ends become spaces.
    The text keeps its length."""
    return text.encode().translate(_TO_LOWER_BLANK if blank else _TO_LOWER).decode()


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a snapshot folder."""
    ship_library(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has it
    (names differ by more than case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def column(df: DataFrame, name: str) -> Column:
    """The column called exactly ``name``, also when it holds dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def text_udf(build: Callable[[], Callable[[str], tuple]], schema: str) -> Callable[..., Column]:
    """A struct-valued column function over one text column.

    ``build`` runs once per task and returns the function that turns one text
    (null arrives as an empty text) into the fields of ``schema`` in order.
    Texts travel in Arrow batches and only one at a time is taken apart.
    """
    names = [part.split(":")[0].strip() for part in schema.split(",")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}
    types = [kinds[part.split(":")[1].strip()] for part in schema.split(",")]

    @F.arrow_udf(schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = build()
        for texts in batches:
            columns: list[list] = [[] for _ in names]
            for text in texts:
                for values, value in zip(columns, one(text.as_py() or ""), strict=True):
                    values.append(value)
            yield pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(columns, types, strict=True)], names)

    return run


_made: dict[str, object] = {}


def once_per_worker(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returned when this worker process last met a new ``key``.
    Only the latest stays, so that workers reused by later jobs don't grow."""
    if key not in _made:
        forget_earlier_jobs()
        _made[key] = make()
    return _made[key]


def forget_earlier_jobs() -> None:
    """Frees what earlier jobs have kept in this worker process."""
    _made.clear()
    give_memory_back()


def give_memory_back() -> None:
    """Returns freed memory to the system.  Allocators keep it otherwise, also
    while the worker idles and the executor needs it for joins."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def leaving_no_memory(function: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """A function of one group, after which freed memory goes back to the system."""

    @wraps(function)
    def run(table: pa.Table) -> pa.Table:
        out = function(table)
        give_memory_back()
        return out

    return run

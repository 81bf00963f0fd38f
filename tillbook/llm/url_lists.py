"""URL filters whose lists change over time.

Filter lists arrive as dated entries: on some day a host, a domain or a path
prefix is added or removed.  The entries of one rule become validity intervals,
and every capture is judged by the entries that were active when it was
fetched.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.common import column


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host without port or user, and path segments, of an absolute URL."""
    rest = F.regexp_replace(url, r"(?s)^[A-Za-z][A-Za-z0-9+.\-]*:|[?#].*$", "")
    host = F.regexp_extract(rest, r"^//(?:[^/@]*@)?([^/:]*)", 1)
    path = F.regexp_replace(rest, r"^//[^/]*", "")
    return F.rtrim(F.lower(host), F.lit(".")), F.filter(F.split(path, "/"), lambda part: part != "")


def rule_keys(url: Column, most_labels: Column, most_segments: Column) -> Column:
    """Every rule that could match a URL: its host, the domains above it (a rule
    for a domain covers its subdomains), and each with the first path segments,
    in lower case like the rules.  No rule has more labels or segments than given."""
    host, segments = url_parts(F.lower(url))
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), most_labels)),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(segments), most_segments)),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.lit("/"), F.array_join(F.slice(segments, 1, F.greatest(n, F.lit(1))), "/"))),
    )
    keys = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


def _clean_rule() -> Column:
    return F.rtrim(F.lower(F.trim("rule")), F.lit("/"))


def deepest_rule(entries: DataFrame) -> DataFrame:
    """One row: the most host labels and the most path segments that a rule has."""
    parts = F.split(_clean_rule(), "/")
    return entries.agg(
        F.coalesce(F.max(F.size(F.split(parts[0], r"\."))), F.lit(1)).alias("most_labels"), F.coalesce(F.max(F.size(parts) - 1), F.lit(0)).alias("most_segments")
    ).select(F.greatest("most_labels", F.lit(1)).alias("most_labels"), F.greatest("most_segments", F.lit(0)).alias("most_segments"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``rule``, ``active_from`` and ``active_to`` (null: still active)
    from dated entries of ``list_name``, ``rule``, ``listed_at`` and ``action``
    (``add`` or ``remove``).

    Repeated additions don't restart an interval, removals of inactive rules do
    nothing, and a removal wins over an addition of the same moment.  Entries
    without a rule, a list, a time or a known action are left out.  Rules are
    compared in lower case, without a trailing slash.
    """
    # One row for each rule and moment, so a rule listed again and again stays small.
    clean = (
        entries.select("list_name", _clean_rule().alias("rule"), "listed_at", (F.lower("action") == "add").alias("active"), F.lower("action").alias("_a"))
        .where(F.col("_a").isin("add", "remove") & (F.col("rule") != "")).dropna(subset=["list_name", "rule", "listed_at"])
        .groupBy("list_name", "rule", "listed_at").agg(F.min("active").alias("active"))
    )
    history = Window.partitionBy("list_name", "rule").orderBy("listed_at")
    turns = clean.withColumn("_was", F.coalesce(F.lag("active").over(history), F.lit(False))).where(F.col("active") != F.col("_was"))
    return (
        turns.withColumn("active_to", F.lead("listed_at").over(history)).where("active")
        .select("list_name", "rule", F.col("listed_at").alias("active_from"), "active_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", fetched_col: str = "fetched_at") -> DataFrame:
    """Per capture its id, ``url``, ``fetched_at``, and the ``lists`` and ``rules``
    (distinct, sorted) that were active at fetch time; ``blocked`` if any was.

    An entry added at a moment is active from that moment on; one removed then
    no longer is.  Captures without a URL, a host or a fetch time match
    nothing.  Repeated captures keep a row each; other columns are left out.
    """
    own = ["id", "url", "fetched_at"]
    distinct = (
        captures.select(column(captures, id_col).alias("id"), column(captures, url_col).alias("url"), column(captures, fetched_col).alias("fetched_at"))
        .groupBy(*own).agg(F.count(F.lit(1)).alias("n"))
    )
    keys = rule_keys(F.col("url"), F.col("most_labels"), F.col("most_segments"))
    keyed = distinct.crossJoin(F.broadcast(deepest_rule(entries))).select(*own, "n", F.explode_outer(keys).alias("key"))
    intervals = validity_intervals(entries)
    active = (F.col("key") == F.col("rule")) & (F.col("fetched_at") >= F.col("active_from")) & (
        F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to"))
    )
    return (
        keyed.join(intervals, active, "left")
        .groupBy(*own).agg(F.first("n").alias("n"), F.sort_array(F.collect_set("list_name")).alias("lists"), F.sort_array(F.collect_set("rule")).alias("rules"))
        .select(F.col("id").alias(id_col), "url", "fetched_at", (F.size("lists") > 0).alias("blocked"), "lists", "rules", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_copy"))
        .drop("_copy")
    )

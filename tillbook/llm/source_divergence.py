"""How far the sources of a language diverge in their words.

The terms that enough documents of a language hold are sorted, numbered and
packed into minimal acyclic transducers: automata that share beginnings and
endings and whose arcs add up to a term's number.  The texts then run through
them, so the recount yields numbers instead of words, and ties between terms
are broken by number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.common import column
from tillbook.operators.numbering import number_rows
from tillbook.session import pin

#: Distinct terms that a task gathers before it hands over their counts.
GATHERED = 500_000
#: Terms of one transducer, and bytes of transducers that one pass over the texts takes along.
TERMS, PASS_BYTES = 500_000, 128 << 20
#: Terms and sources on each side of a block in which sources are compared.
WIDTH, SOURCES = 16_384, 128
#: Shares are whole numbers of this part.
SCALE = 1_000_000_000

# ASCII letters in lower case and all other characters make terms; the rest of ASCII parts them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_TERM_BYTES).split()


class Transducer:
    """Minimal acyclic transducer from sorted distinct terms to 0, 1, 2, ..."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, passed: np.ndarray, final: np.ndarray):
        # An arc's key is its state times 256 plus its byte; passing it skips so many terms.
        self.keys, self.targets, self.passed, self.final = keys, targets, passed, final

    @classmethod
    def build(cls, terms: list[bytes]) -> Transducer:
        """Adds one term after the other; states behind the last branch can't
        change any more and are replaced by equal ones."""
        register: dict[tuple, int] = {}
        states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        path: list[list] = [[False, []]]  # open states of the latest term: final, arcs

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                known = (final, tuple(arcs))
                if known not in register:
                    register[known] = len(states)
                    states.append(known)
                path[-1][1][-1] = (path[-1][1][-1][0], register[known])

        last = b""
        for term in terms:
            shared = 0
            for a, b in zip(last, term):
                if a != b:
                    break
                shared += 1
            close(shared)
            for byte in term[shared:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = term
        close(0)
        states.append((path[0][0], tuple(path[0][1])))

        # States come after those that their arcs lead to; the first one shall be state 0.
        top, sizes = len(states) - 1, []
        keys, targets, passed = [], [], []
        for state, (final, arcs) in enumerate(states):
            before = int(final)
            for byte, target in arcs:
                keys.append((top - state) << 8 | byte)
                targets.append(top - target)
                passed.append(before)
                before += sizes[target]
            sizes.append(before)
        order = np.argsort(np.array(keys, np.int64), kind="stable")
        arrays = (np.array(values, kind)[order] for values, kind in ((keys, np.int64), (targets, np.int32), (passed, np.int32)))
        return cls(*arrays, np.array([final for final, _ in reversed(states)], bool))

    def packed(self) -> bytes:
        return b"".join([np.array([len(self.keys)], np.int64).tobytes(), *(a.tobytes() for a in (self.keys, self.targets, self.passed, self.final))])

    @classmethod
    def unpacked(cls, data: bytes) -> Transducer:
        n = int(np.frombuffer(data, np.int64, 1)[0])
        return cls(np.frombuffer(data, np.int64, n, 8), np.frombuffer(data, np.int32, n, 8 + 8 * n), np.frombuffer(data, np.int32, n, 8 + 12 * n), np.frombuffer(data, bool, -1, 8 + 16 * n))

    def numbers(self, terms: list[bytes]) -> np.ndarray:
        """Each term's number, or -1; all terms take their next step together."""
        length = np.fromiter(map(len, terms), np.int64, len(terms))
        text, start = np.frombuffer(b"".join(terms), np.uint8), np.cumsum(length) - length
        out, live = np.full(len(terms), -1), np.arange(len(terms))
        state, before, step = np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64), 0
        while len(live):
            ended = live[length[live] == step]
            ended = ended[self.final[state[ended]]]
            out[ended] = before[ended]
            live = live[length[live] > step]
            key = state[live] << 8 | text[start[live] + step]
            at = np.searchsorted(self.keys, key)
            at[at == len(self.keys)] = 0
            found = self.keys[at] == key if len(self.keys) else np.zeros(len(at), bool)
            live, at = live[found], at[found]
            state[live] = self.targets[at]
            before[live] += self.passed[at]
            step += 1
        return out


def _kept_terms(texts: DataFrame, least_documents: int) -> DataFrame:
    """``lang``, ``term`` and ``ordinal`` (from 1) of terms in enough documents."""

    def documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in gathered.items():
                yield pa.record_batch([pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["lang", "term", "n"])
            gathered.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                gathered.setdefault(lang, Counter()).update(set(terms_of(text.as_py())))
                if sum(map(len, gathered.values())) > GATHERED:
                    yield from rows()
        yield from rows()

    counted = texts.mapInArrow(documents_with, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    return pin(number_rows(counted.where(F.col("n") >= least_documents).select("lang", "term"), ["lang"], ["term"], "ordinal"), "terms")


def _transducers(terms: DataFrame) -> DataFrame:
    """``lang``, ``first`` (the ordinal before its terms) and the packed transducer of each range of terms."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("ordinal")
        packed = Transducer.build(table["term"].cast(pa.binary()).to_pylist()).packed()
        return pa.table({"lang": table["lang"][:1], "first": table["first"][:1], "packed": pa.array([packed], pa.binary())})

    first = (F.floor((F.col("ordinal") - 1) / TERMS) * TERMS).cast("long")
    return pin(terms.withColumn("first", first).groupBy("lang", "first").applyInArrow(build, "lang string, first long, packed binary"), "transducers")


def _recounted(texts: DataFrame, transducers: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and ``n``, the term's occurrences there.

    Each pass over the texts takes along transducers of PASS_BYTES at most, or
    one; a larger vocabulary takes more passes.
    """
    spark = texts.sparkSession
    passes: list[list] = []
    room = 0
    for row in transducers.select("lang", "first", F.length("packed").alias("size")).orderBy("lang", "first").collect():  # one row for many terms
        if room < row["size"]:
            passes.append([])
            room = PASS_BYTES
        room -= row["size"]
        passes[-1].append((row["lang"], row["first"]))
    schema = "lang string, source string, ordinal long, n long"
    counted = spark.createDataFrame([], schema)
    for chosen in passes:
        wanted = spark.createDataFrame(chosen, "lang string, first long")
        shared = spark.sparkContext.broadcast([tuple(row) for row in transducers.join(wanted, ["lang", "first"]).collect()])  # bounded by PASS_BYTES

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            by_lang: dict[str, list[tuple[int, Transducer]]] = {}
            for lang, first, packed in shared.value:
                by_lang.setdefault(lang, []).append((first, Transducer.unpacked(bytes(packed))))
            gathered: dict[tuple[str, str], Counter] = {}

            def rows() -> Iterator[pa.RecordBatch]:
                for (lang, source), counts in gathered.items():
                    terms, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                    for first, transducer in by_lang[lang]:
                        number = transducer.numbers(terms)
                        known = number >= 0
                        size = int(known.sum())
                        yield pa.record_batch([pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(number[known] + first + 1), pa.array(n[known])], ["lang", "source", "ordinal", "n"])
                gathered.clear()

            for batch in batches:
                for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    if lang in by_lang:
                        gathered.setdefault((lang, source), Counter()).update(terms_of(text.as_py()))
                        if sum(map(len, gathered.values())) > GATHERED:
                            yield from rows()
            yield from rows()

        counted = counted.unionByName(texts.mapInArrow(count, schema))
    return pin(counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "recounted")


def _share(n: str, total: str, terms: str):
    """A term's smoothed share of the occurrences, exactly."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20,0)) * {SCALE}BD) div cast({total} + 2 * {terms} as decimal(20,0))")


def _pair_sums(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` (numbers of two sources, a < b) and ``value``, the
    sum of their divergence over all terms of the language.

    Terms and sources are cut into blocks.  A source's share of the terms that
    it lacks is one number, so each block gets it once for each source.
    """
    groups = groups.where("terms > 0").withColumn("rare", _share("0", "total", "terms"))
    blocks = F.ceil(F.col("sources") / SOURCES).cast("long")
    own = F.floor(F.col("number") / SOURCES).cast("long")
    facing = lambda rows: rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    low, high = F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high")
    place = ["lang", "number", "terms"]
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms")).withColumn("slice", F.floor((F.col("ordinal") - 1) / WIDTH).cast("long"))
    cells = facing(shares).select(*place, "slice", low, high, F.col("ordinal").cast("long").alias("ordinal"), "share")
    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("terms") - 1) / WIDTH).cast("long")))
    rare = facing(groups.withColumn("slice", slices)).select(*place, "slice", low, high, F.lit(None).cast("long").alias("ordinal"), F.col("rare").alias("share"))

    def compare(table: pa.Table) -> pa.Table:
        first, low, high = (table[name][0].as_py() for name in ("slice", "low", "high"))
        width = min(WIDTH, table["terms"][0].as_py() - first * WIDTH)
        number, share = table["number"].to_numpy(), table["share"].to_numpy()
        whole = table["ordinal"].is_null().to_numpy()
        at = table["ordinal"].fill_null(1).to_numpy() - 1 - first * WIDTH
        sources = np.unique(number[whole])
        row = np.searchsorted(sources, number)
        matrix = np.empty((len(sources), width), np.int64)
        matrix[row[whole]] = share[whole][:, None]
        matrix[row[~whole], at[~whole]] = share[~whole]
        found: tuple[list, list, list] = ([], [], [])
        for i in np.flatnonzero(sources // SOURCES == low):
            start = i + 1 if low == high else int(np.searchsorted(sources, high * SOURCES))
            apart = matrix[start:] - matrix[i]
            values = (apart * apart // (matrix[start:] + matrix[i])).sum(1)
            for out, part in zip(found, (np.full(len(values), sources[i]), sources[start:], values)):
                out.append(part)
        a, b, value = (np.concatenate([np.zeros(0, np.int64), *part]) for part in found)
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(a), pa.string()), "a": a, "b": b, "value": value})

    compared = cells.unionByName(rare).groupBy("lang", "slice", "low", "high").applyInArrow(compare, "lang string, a long, b long, value long")
    return compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergence(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every
    source of every language.

    Part ``pair`` names each other source of the language, the most different
    first; part ``term`` the ``top`` terms that the source overuses most against
    its language.  With p and q the smoothed shares of a term on both sides, its
    divergence is (p - q)^2 / (p + q), in whole billionths.  Terms count that
    ``least_documents`` documents of the language hold.

    Null texts, languages and sources count as empty ones.  Repeated rows count
    as often as they occur; other columns are left out.
    """
    texts = documents.select(*[F.coalesce(column(documents, name), F.lit("")).alias(alias) for name, alias in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    terms = _kept_terms(texts, least_documents)
    counts = _recounted(texts, _transducers(terms))

    kept = terms.groupBy("lang").agg(F.max("ordinal").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    found = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["total", "terms"])
    numbered = number_rows(found, ["lang"], ["source"], "number").withColumn("number", F.col("number") - 1)
    groups = pin(numbered.join(numbered.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.sum("total").alias("lang_total")), "lang"), "groups")

    sums = pin(_pair_sums(counts, groups), "pairs")
    other = groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    pairs = groups.select("lang", "source", F.col("number").alias("a")).join(other, "lang").where("a != b").join(both, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    shares = counts.withColumn("in_lang", F.sum("n").over(Window.partitionBy("lang", "ordinal"))).join(groups, ["lang", "source"])
    shares = shares.select("lang", "source", "ordinal", _share("n", "total", "terms").alias("p"), _share("in_lang", "lang_total", "terms").alias("q"))
    over = shares.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    best = over.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal"))).where(F.col("rank") <= top)
    best = best.join(terms, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.unionByName(best)

"""Quality rules: text statistics and n-gram perplexity bands.

The language model is a character n-gram model with modified Kneser-Ney
smoothing, trained on the corpus itself.  Spark counts the n-grams of every
whole text, per language, and computes discounts, continuation counts and
interpolated probabilities as DataFrame aggregations.  The model keeps every
n-gram.  Tasks receive the frequent ones as arrays sorted by hash, which cover
nearly all of a text; what a text has beyond them meets the rest of the model
in a join, so neither part has to fit the memory of one machine.

A document is rejected when its perplexity lies outside the band of its
language: the median of the logarithm plus or minus a multiple of its spread.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.common import WORD, column, forget_earlier_jobs, free_name, give_memory_back
from tillbook.session import pin

ORDER = 5
#: Bits of a character's class; an n-gram is its classes side by side in one long.
CHAR_BITS = 12
#: N-grams that every task receives, at most, about 16 bytes each; texts meet the others in a join.
FREQUENT_GRAMS = 1 << 22
#: Characters that one step takes at most, unless a single text is longer.
CHUNK_CHARS = 1 << 20
#: Distinct n-grams that a task gathers before it passes their counts on.
TASK_GRAMS = 2_000_000

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Half the width of a band, in standard deviations.
BAND_WIDTH = 7.0
#: Texts of so many characters show how far a language's texts lie apart; shorter ones, how much chance adds.
LONG_CHARS = 4000
#: Least deviations, which keep bands open where a language's texts are all alike.
LEAST_SPREAD, LEAST_WITHIN = 0.01, 1.0

_SYMBOLS = "#*$%&|<>"
_MASK = (1 << CHAR_BITS) - 1
_MARKS = np.array([0 < c < 128 and not chr(c).isalnum() and c != 32 for c in range(1 << CHAR_BITS)])
_MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9))


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    words = WORD.findall(text)
    lines = text.split("\n")
    repeated = len(lines) - len(set(lines))
    if repeated:
        lines = [line for line in lines if WORD.search(line)]
        repeated = len(lines) - len(set(lines))
    return len(words), len("".join(words)), sum(map(text.count, _SYMBOLS)), repeated, _repeated(words)


def _repeated(words: list[str]) -> int:
    """Words that lie in a window of REPEAT_WINDOW words found twice or more."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(REPEAT_WINDOW):
        windows = windows * _MIX[1] + codes[k : k + n]
    ranked = np.sort(windows)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(np.isin(windows, twice))
    starts[at] += 1
    np.subtract.at(starts, at + REPEAT_WINDOW, 1)
    return int((np.cumsum(starts[:-1]) > 0).sum())


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of the texts, and each text's
    number of characters.

    Texts are lower-cased, with single spaces.  A run of one punctuation mark
    counts once: its later marks are certain and would make junk look fluent.
    """
    plain = [" ".join(text.lower().split()) for text in texts]
    ends = np.cumsum([len(text) + ORDER - 1 for text in plain])
    pad = "\0" * (ORDER - 1)
    codes = np.frombuffer((pad + pad.join(plain) + pad).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(codes < 1 << CHAR_BITS, codes, (codes ^ (codes >> 7)) & _MASK | 1)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != codes[:-1]) | ~_MARKS[codes[1:]]
    before = np.concatenate([[0], np.cumsum(kept)])
    lengths = np.diff(before[np.concatenate([[0], ends])]) - (ORDER - 1)
    codes = codes[kept]
    grams = np.zeros(len(codes) - ORDER + 1, np.int64)
    for k in range(ORDER):
        grams = (grams << CHAR_BITS) | codes[k : k + len(grams)]
    return grams[(grams & _MASK) > 0], lengths


def _chunks(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def count_grams(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``gram`` and ``n``: how often each n-gram stands in all whole
    texts of a language.  Null languages count as one language of their own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_earlier_jobs()
        held: dict[str | None, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def merged(lang) -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([k for k, _ in held[lang]]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n for _, n in held[lang]]), len(keys)).astype(np.int64)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang in list(held):
                keys, n = merged(lang)
                for i in range(0, len(keys), 100_000):
                    part = keys[i : i + 100_000]
                    yield pa.record_batch([pa.array([lang] * len(part), pa.string()), pa.array(part), pa.array(n[i : i + 100_000])], ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            by_lang: dict[str | None, list[str]] = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if text:
                    by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                for part in _chunks(texts):
                    held[lang].append(np.unique(_grams(texts[part])[0], return_counts=True))
                    if len(held[lang]) >= 8:
                        held[lang] = [merged(lang)]
            if sum(len(keys) for parts in held.values() for keys, _ in parts) > TASK_GRAMS:
                yield from passed_on()
        yield from passed_on()
        give_memory_back()

    rows = documents.select(column(documents, lang_col).cast("string").alias("lang"), column(documents, text_col).alias("text"))
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _prefix(gram: str) -> Column:
    """The n-gram without its last character."""
    return F.shiftright(gram, CHAR_BITS)


def _suffix(gram: str, size: int) -> Column:
    """The last ``size`` characters of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << CHAR_BITS * size) - 1))


def _discounts(level: DataFrame) -> DataFrame:
    """Per language what counts of 1, 2, and 3 or more give up to unseen n-grams."""
    once, twice, thrice, four = (F.col(name) for name in ("_1", "_2", "_3", "_4"))
    y = once / (once + 2 * twice)
    usual = (once > 0) & (twice > 0) & (thrice > 0) & (four > 0)
    found = ((1 - 2 * y * twice / once, 0.95, 0.5), (2 - 3 * y * thrice / twice, 1.9, 0.75), (3 - 4 * y * four / thrice, 2.9, 0.9))
    return level.groupBy(F.col("lang").alias("_l")).agg(*(F.count_if(F.col("n") == k).alias(f"_{k}") for k in (1, 2, 3, 4))).select(
        "_l", *(F.when(usual, F.greatest(F.lit(0.1), F.least(F.lit(most), cut))).otherwise(other).alias(f"cut{k}") for k, (cut, most, other) in enumerate(found, 1))
    )


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` and ``log_p``, the logarithm of the last
    character's interpolated probability after the characters before it.

    N-grams with a count of 0 get what the model keeps for unseen ones, and
    null in a language without any count.
    """
    levels = {ORDER: pin(counts.select("lang", "gram", "n", F.col("n").alias("often")), "grams")}
    for size in range(ORDER - 1, 0, -1):
        # An n-gram counts by how many characters stand before it; at a text's start nothing does, and its frequency counts.
        shorter = levels[size + 1].groupBy("lang", _suffix("gram", size).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("kinds"), F.sum("often").alias("often"))
        starts = (F.shiftright("gram", CHAR_BITS * (size - 1)) == 0) & F.lit(size > 1)
        levels[size] = pin(shorter.select("lang", "gram", F.when(starts, F.col("often")).otherwise(F.col("kinds")).alias("n"), "often"), "grams")
    letters = F.count_if(F.col("n") > 0)
    lower = levels[1].groupBy(F.col("lang").alias("_lower_lang")).agg(F.when(letters > 0, 1 / (letters + 1)).alias("lower")).withColumn("_lower_gram", F.lit(0).cast("long"))
    for size in range(1, ORDER + 1):
        # One row for each language.
        level = levels[size].join(F.broadcast(_discounts(levels[size])), F.col("lang").eqNullSafe(F.col("_l")))
        cut = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("cut1")).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3"))
        history = Window.partitionBy("lang", _prefix("gram"))
        level = level.select("lang", "gram", "n", cut.alias("cut")).select("*", F.sum("n").over(history).alias("total"), F.sum("cut").over(history).alias("left"))
        shorter = F.broadcast(lower) if size == 1 else lower
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("left") * F.col("lower")) / F.col("total")).otherwise(F.col("lower"))
        level = level.join(shorter, F.col("lang").eqNullSafe(F.col("_lower_lang")) & (_suffix("gram", size - 1) == F.col("_lower_gram"))).select("lang", "gram", "n", p.alias("p"))
        lower = level.select(F.col("lang").alias("_lower_lang"), F.col("gram").alias("_lower_gram"), F.col("p").alias("lower"))
    return level.select("lang", "gram", "n", F.log("p").cast("float").alias("log_p"))


class HashArray:
    """Keys sorted by their hash, found through the hash's leading bits."""

    def __init__(self, keys: np.ndarray):
        hashes = self._hash(keys)
        self.order = np.argsort(hashes, kind="stable")
        self.keys = np.append(keys[self.order], -1)
        self.shift = np.uint64(64 - max(4, len(keys).bit_length() + 1))
        heads = (hashes[self.order] >> self.shift).astype(np.int64)
        sizes = np.bincount(heads, minlength=1 << (64 - int(self.shift)))
        self.starts = (np.cumsum(sizes) - sizes).astype(np.int32)
        self.depth = int(sizes.max(initial=0))

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * _MIX[0]
        return (mixed ^ (mixed >> np.uint64(32))) * _MIX[1]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Positions in the sorted arrays; -1 for keys that aren't there."""
        at = self.starts[self._hash(wanted) >> self.shift].astype(np.int64)
        found = self.keys[at] == wanted
        out = np.where(found, at, -1)
        rest = np.flatnonzero(~found)
        for step in range(1, self.depth):
            if not len(rest):
                break
            next_at = np.minimum(at[rest] + step, len(self.keys) - 1)
            found = self.keys[next_at] == wanted[rest]
            out[rest[found]] = next_at[found]
            rest = rest[~found]
        return out


def split_by_frequency(model: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The model's most frequent n-grams, FREQUENT_GRAMS at most, and the others
    (None if there are none)."""
    size = F.floor(F.log2(F.greatest("n", F.lit(1))))
    total, least = 0, None
    for row in model.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > FREQUENT_GRAMS:
            least = row["size"] + 1
            break
    return (model, None) if least is None else (model.where(size >= least), model.where(size < least))


def _arrays(model: DataFrame) -> dict[str | None, tuple[HashArray, np.ndarray]]:
    """Per language the n-grams sorted by hash, and their logarithms."""
    table = model.select("lang", "gram", "log_p").toArrow()
    langs = table["lang"].combine_chunks().dictionary_encode()
    code = langs.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    gram, log_p = table["gram"].to_numpy(), table["log_p"].to_numpy()
    names = [*langs.dictionary.to_pylist(), None]
    out = {}
    for k in np.unique(code):
        index = HashArray(gram[code == k])
        out[names[k]] = index, log_p[code == k][index.order]
    return out


_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_scored")


def text_scores(documents: DataFrame, carry: Sequence[str] = (), text_col: str = "text", lang_col: str = "lang", trained_on: DataFrame | None = None) -> DataFrame:
    """``_row`` (a struct of the columns ``carry``), ``lang``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_scored`` (characters that
    the model scored) and ``log_perplexity`` (null for texts without a word).

    ``trained_on`` (default: the documents themselves) gives the model's counts.
    """
    counts = count_grams(documents, text_col, lang_col)
    if trained_on is not None:
        unseen = counts.withColumn("n", F.lit(0).cast("long"))
        counts = count_grams(trained_on, text_col, lang_col).unionByName(unseen).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequent, others = split_by_frequency(pin(gram_probabilities(counts), "model"))
    shared = documents.sparkSession.sparkContext.broadcast(_arrays(frequent))

    @F.arrow_udf(", ".join(f"{name} long" for name in _FIELDS) + ", log_sum double, others array<long>")
    def scores(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        forget_earlier_jobs()
        models = shared.value
        for text_array, lang_array in batches:
            texts = [text or "" for text in text_array.to_pylist()]
            rows_of: dict[str | None, list[int]] = defaultdict(list)
            for i, lang in enumerate(lang_array.to_pylist()):
                rows_of[lang].append(i)
            stats = np.array([text_statistics(text) for text in texts], np.int64).reshape(len(texts), -1)
            lengths, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            missed: list[np.ndarray | None] = [None] * len(texts)
            for lang, rows in rows_of.items():
                for part in _chunks([texts[i] for i in rows]):
                    grams, n = _grams([texts[i] for i in rows[part]])
                    logs, found = np.zeros(len(grams)), np.zeros(len(grams), bool)
                    if lang in models:
                        index, log_p = models[lang]
                        at = index.find(grams)
                        found = at >= 0
                        logs[found] = log_p[at[found]]
                    total, ends = np.concatenate([[0.0], np.cumsum(logs)]), np.cumsum(n)
                    lengths[rows[part]] = n
                    sums[rows[part]] = total[ends] - total[ends - n]
                    if not found.all():
                        for i, begin, end in zip(rows[part], ends - n, ends, strict=True):
                            missed[i] = grams[begin:end][~found[begin:end]]
            columns = [*(pa.array(stats[:, k]) for k in range(stats.shape[1])), pa.array(lengths), pa.array(sums), pa.array(missed, pa.list_(pa.int64()))]
            yield pa.StructArray.from_arrays(columns, [*_FIELDS, "log_sum", "others"])
        give_memory_back()

    lang = column(documents, lang_col).cast("string")
    name = free_name(documents, "_scores")
    scored = documents.withColumn(name, scores(column(documents, text_col), lang)).select(
        F.struct(*(column(documents, c) for c in carry)).alias("_row"), lang.alias("lang"), f"{name}.*"
    )
    if others is None:
        scored = scored.withColumn("rest", F.lit(0.0))
    else:
        scored = pin(scored.withColumn("_id", F.monotonically_increasing_id()), "scored")
        wanted = scored.select(F.col("_id").alias("_of"), F.col("lang").alias("_l"), F.explode("others").alias("_gram"))
        rest = wanted.join(others, F.col("_l").eqNullSafe(F.col("lang")) & (F.col("_gram") == F.col("gram"))).groupBy("_of").agg(F.sum("log_p").alias("rest"))
        scored = scored.join(rest, F.col("_id") == F.col("_of"), "left")
    log_sum = F.col("log_sum") + F.coalesce("rest", F.lit(0.0))
    return scored.select("_row", "lang", *_FIELDS, F.when(F.col("n_scored") > 0, -log_sum / F.col("n_scored")).alias("log_perplexity"))


def perplexity_bands(scored: DataFrame) -> DataFrame:
    """Per ``lang`` the centre of log perplexity and its two parts of spread:
    ``between`` texts, and ``within`` them, which falls with a text's length.

    Medians set all three, so neither junk nor copies move them much.  A
    language without short or long texts takes the other part alone.
    """
    centre = scored.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("centre"))
    far = F.abs(F.col("log_perplexity") - F.col("centre"))
    long = F.col("n_scored") >= LONG_CHARS
    return (
        scored.select(F.col("lang").alias("_l"), "log_perplexity", "n_scored").join(F.broadcast(centre), F.col("_l").eqNullSafe(F.col("lang")))
        .groupBy("lang", "centre").agg(
            (1.4826 * F.percentile_approx(F.when(long, far), 0.5, 10_000)).alias("between"),
            (1.4826 * F.percentile_approx(F.when(~long, far * F.sqrt("n_scored")), 0.5, 10_000)).alias("within"),
        )
        .select("lang", "centre", F.greatest("between", F.lit(LEAST_SPREAD)).alias("between"), F.greatest("within", F.lit(LEAST_WITHIN)).alias("within"))
    )


def quality_verdicts(documents: DataFrame, carry: Sequence[str] = ("doc_id",), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The columns ``carry`` of each document with its statistics, ``base_failed``,
    ``perplexity``, its band ``least_perplexity`` to ``most_perplexity``, and ``kept``.

    A document fails the base rules with under MIN_WORDS words (so do null and
    empty texts) or with over MAX_REPEATED_PERCENT percent of its words in
    repeated windows.  Bands are set by the documents that pass.  Every row
    gets its own verdict, repeated ones too.  A carried column may not have the
    name of a new one.
    """
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    scored = pin(text_scores(documents, carry, text_col, lang_col).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats), "quality", compression="zstd")
    # One row for each language.
    bands = F.broadcast(perplexity_bands(scored.where(~F.col("base_failed"))).withColumnRenamed("lang", "_l"))
    reach = BAND_WIDTH * F.sqrt(F.col("between") ** 2 + F.col("within") ** 2 / F.greatest("n_scored", F.lit(1)))
    perplexity = F.exp("log_perplexity")
    least, most = F.exp(F.col("centre") - reach), F.exp(F.col("centre") + reach)
    return scored.join(bands, F.col("lang").eqNullSafe(F.col("_l")), "left").select(
        "_row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(perplexity.between(least, most), F.lit(True))).alias("kept"),
        perplexity.alias("perplexity"), least.alias("least_perplexity"), most.alias("most_perplexity"),
    )


def keep_good(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass, with their own columns only."""
    row = free_name(documents, "_document")
    whole = documents.select(F.struct(*(column(documents, c) for c in documents.columns)).alias(row), column(documents, text_col).alias("text"), column(documents, lang_col).alias("lang"))
    return quality_verdicts(whole, [row]).where("kept").select(f"{row}.*")

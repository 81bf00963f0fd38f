"""Groups words with the likely spelling behind them.

Every word, marked with an end sign, is turned so that each of its places comes
last once.  All such rotations are sorted.  Two words that differ in the last
character of a rotation agree in the rest of it, so replacements are rotations
with the same beginning, and a word that lacks the character is that beginning
as a whole.  One scan over the sorted rotations thus meets all words one edit
apart, each pair once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.common import column
from tillbook.session import pin

#: Distinct words that a task gathers before it hands over their counts.
GATHERED = 500_000

# Words are runs of ASCII letters and of U+00C0 to U+00FF, which are single
# bytes in Latin-1.  Only A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text in Latin-1, in which each character is a byte."""
    return text.encode("latin-1", "replace").translate(_WORD_BYTES).split()


def word_counts(documents: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of long and frequent words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in gathered]
            batch = pa.record_batch([pa.array(words, pa.string()), pa.array(list(gathered.values()), pa.int64())], ["word", "n"])
            gathered.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                gathered.update([word for word in words_of(text.as_py() or "") if len(word) >= least_length])
                if len(gathered) > GATHERED:
                    yield rows()
        yield rows()

    counted = documents.select(column(documents, text_col)).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (words one edit apart) and ``best``, the most frequent
    of them, for words that have any.

    A beginning has one rotation for each character of the alphabet at most, and
    one for the word without it, so groups stay small however many words there are.
    """
    place = "explode(sequence(0, length(word)))"
    turned = words.withColumn("i", F.expr(place))
    end = "concat(substring(word, i + {skip}), '$', substring(word, 1, i))"
    whole = turned.select(F.expr(end.format(skip=1)).alias("beginning"), "word", "n", F.lit(True).alias("whole"), F.lit(False).alias("lacks"))
    # Deleting any of several equal characters in a row gives the same word: the first one stands for all.
    first = "i = 0 or substring(word, i, 1) != substring(word, i + 1, 1)"
    skipping = turned.where("i < length(word)").select(F.expr(end.format(skip=2)).alias("beginning"), "word", "n", F.lit(False).alias("whole"), F.expr(first).alias("lacks"))
    rotations = whole.unionByName(skipping)
    member = F.struct((-F.col("n")).alias("order"), "word", "whole", "lacks")
    groups = rotations.groupBy("beginning").agg(F.sort_array(F.collect_list(member)).alias("members")).where("size(members) > 1")
    met = groups.select("members", F.explode("members").alias("m")).select(
        F.col("m.word").alias("word"),
        F.expr("filter(members, x -> x.word != m.word and ((not x.whole and not m.whole) or (x.whole and m.lacks) or (m.whole and x.lacks)))").alias("near"),
    )
    met = met.where("size(near) > 0").select("word", F.size("near").alias("met"), F.expr("near[0]").alias("first"))
    best = F.min(F.struct("first.order", "first.word"))
    return met.groupBy("word").agg(F.sum("met").alias("n_near"), best.alias("best")).select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.order")).alias("n")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of words that have a ``form``: each step doubles the
    way that every word has gone.  Forms get more frequent by a factor, so ways
    are short."""
    ways = pin(forms.select("word", F.col("form").alias("root")), "ways")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = pin(ways.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "ways")
        ways = further.select("word", "root")
        if not further.where("moved").limit(1).count():
            return ways


def spelling_variants(documents: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word
    with enough characters and occurrences.

    Two words are near if one inserted, deleted or replaced character parts them.
    A word's form is its most frequent near word (of equally frequent ones the
    first by code points), if that is ``factor`` times as frequent (more than 1);
    its root is where the forms lead.  Words without a form have null there and
    are their own root.

    Null and empty texts have no words; repeated rows count as often as they
    occur; other columns are left out.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, or forms could lead in circles")
    words = pin(word_counts(documents, text_col, least_length, least_count), "words")
    known = words.join(near_words(words), "word", "left")
    trusted = F.col("best.n") >= factor * F.col("n")
    known = pin(
        known.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(trusted, F.col("best.word")).alias("form"), F.when(trusted, F.col("best.n")).alias("form_n")),
        "variants",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

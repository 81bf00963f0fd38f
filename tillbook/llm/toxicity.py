"""Toxicity scores from a weighted finite-state grammar over clauses.

The words of a clause become symbols: insult, threat, target, negation, report
or other.  One transducer each rewrites and weighs them: a threat counts when it
has a target, an insult more when it has one, and negated or reported ones count
less.  Their composition reads a clause once and weighs what it finds.  A text is
judged by its worst passage: one insult alone, a negated or a reported one isn't
enough, an aimed one is, and so are several that stand close together.

English words of each kind are given.  Further insults, as word stems of any
language, are learned from labelled texts and weigh as much as the given ones:
no word is enough by itself.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.common import column, free_name, once_per_worker, text_udf
from tillbook.session import pin

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"
#: Symbols that transducers write for a threat with a target and for anything that counts less.
AIMED = "aimed"

#: Insult stems: a word counts when it begins with one.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting", "imbecile", "dumbass", "asshole", "bastard", "bitch", "retard")
#: Whole words of the other kinds.
WORDS: dict[str, tuple[str, ...]] = {
    THREAT: ("kill", "hurt", "destroy", "beat", "shoot", "stab", "strangle", "punish"),
    TARGET: ("you", "your", "yours", "yourself", "he", "she", "him", "her", "they", "them", "their"),
    NEGATION: ("not", "no", "never", "isn't", "aren't", "wasn't", "don't", "won't", "without"),
    REPORT: ("said", "says", "called", "wrote", "reported", "quoted", "claimed", "alleged"),
}
#: Words over which a negation, a report or a target acts.
REACH = 4

#: Labelled texts that stems are learned from, at most.
SAMPLE_ROWS = 6000
#: Lengths of learned stems, and the log-likelihood gain that one must bring.
STEM_LETTERS, LEAST_GAIN = range(3, 11), 14.0
#: Share of a stem's texts that must be toxic, for stems that count wherever they stand and for dense ones.
LEAST_SHARE, LEAST_DENSE_SHARE = 0.95, 0.65
#: Some stems also begin harmless words; labelled texts teach these when they have one for so many characters.
#: While stems are counted, DENSE marks those.
CHARS_PER_HIT, DENSE = 1000, "+"
#: Characters of a passage, in which weights add up.
PASSAGE = 1000
#: From this score on a text is called toxic.
THRESHOLD = 0.3

_CLAUSE_END = re.compile(r"[.!?;:\n]")
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class Transducer:
    """Weighted transducer over symbols: ``step(state, symbol)`` gives the next
    state, the symbol written and a factor for its weight."""

    def __init__(self, step: Callable[[object, str], tuple[object, str, float]], start: object = 0):
        self.step, self.start = step, start

    def then(self, other: "Transducer") -> "Transducer":
        """The composition: ``other`` reads what this one writes."""

        def step(states, symbol):
            first, between, weight = self.step(states[0], symbol)
            second, written, factor = other.step(states[1], between)
            return (first, second), written, weight * factor

        return Transducer(step, (self.start, other.start))

    def compiled(self, symbols: Iterable[str]) -> dict[object, dict[str, tuple[object, str, float]]]:
        """The transition table of all states that the symbols reach."""
        table: dict[object, dict[str, tuple[object, str, float]]] = {}
        open_states = [self.start]
        while open_states:
            state = open_states.pop()
            if state not in table:
                table[state] = {symbol: self.step(state, symbol) for symbol in symbols}
                open_states += [after for after, _, _ in table[state].values()]
        return table


def _after(cue: str, factors: Mapping[str, float]) -> Transducer:
    """Weighs symbols that follow ``cue`` within REACH words."""

    def step(left: int, symbol: str) -> tuple[int, str, float]:
        return (REACH if symbol == cue else max(0, left - 1)), symbol, factors.get(symbol, 1.0) if left else 1.0

    return Transducer(step)


def _threats() -> Transducer:
    """Writes ``aimed`` for a target within REACH words after a threat."""

    def step(left: int, symbol: str) -> tuple[int, str, float]:
        if symbol == THREAT:
            return REACH, symbol, 1.0
        return (0, AIMED, 1.0) if left and symbol == TARGET else (max(0, left - 1), symbol, 1.0)

    return Transducer(step)


def _weights() -> Transducer:
    """What each written symbol counts by itself."""
    own = {INSULT: 0.3, AIMED: 1.2}
    return Transducer(lambda state, symbol: (state, symbol, own.get(symbol, 0.0)))


def clause_grammar() -> dict[object, dict[str, tuple[object, str, float]]]:
    """The composed transition table."""
    whole = (
        _threats().then(_after(TARGET, {INSULT: 1.5})).then(_after(NEGATION, {INSULT: 0.4, AIMED: 0.25}))
        .then(_after(REPORT, {INSULT: 0.5, AIMED: 0.25})).then(_weights())
    )
    return whole.compiled((INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER))


class ClauseScorer:
    """Scores texts by the grammar, with stems of insults and learned ones."""

    def __init__(self, learned: Iterable[str] = ()):
        self.stems = sorted({*INSULTS, *learned})
        self.kinds = {word: kind for kind, words in WORDS.items() for word in words}
        self.table = clause_grammar()
        self.start = next(iter(self.table))
        self.cues = ahocorasick.Automaton()
        for cue in {*self.stems, *WORDS[THREAT]}:
            self.cues.add_word(cue, len(cue))
        self.cues.make_automaton()
        self.insult = re.compile("|".join(map(re.escape, self.stems)))

    def clauses(self, text: str) -> Iterator[tuple[int, str]]:
        """Start and text of clauses in which a word begins with an insult stem or a threat."""
        done = -1
        for last, length in self.cues.iter(text):
            at = last - length + 1
            if at < done or at and text[at - 1].isalpha():
                continue
            begin = max((text.rfind(mark, max(done, 0), at) + 1 for mark in ".!?;:\n"), default=0)
            end = _CLAUSE_END.search(text, at)
            done = end.start() if end else len(text)
            yield begin, text[begin:done]

    def weights(self, clause: str) -> Iterator[tuple[int, float]]:
        """Where words of the clause stand that weigh something, and their weights."""
        state = self.start
        for token in _TOKEN.finditer(clause):
            word = token[0]
            kind = INSULT if self.insult.match(word) else self.kinds.get(word, OTHER)
            state, _, weight = self.table[state][kind]
            if weight:
                yield token.start(), weight

    def score(self, text: str) -> float:
        """0 without a match; towards 1 as the matches of one passage add up."""
        passage: deque[tuple[int, float]] = deque()
        most = 0.0
        for begin, clause in self.clauses(text.lower()):
            for at, weight in self.weights(clause):
                passage.append((begin + at, weight))
                while passage[0][0] <= begin + at - PASSAGE:
                    passage.popleft()
                most = max(most, sum(weight for _, weight in passage))
        return 1 - math.exp(-most)


def _stems_of(text: str) -> set[str]:
    """Stems of the text's words, and with DENSE those that it repeats often."""
    found: Counter[str] = Counter()
    for word, often in Counter(_TOKEN.findall(text.lower())).items():
        for n in STEM_LETTERS:
            if len(word) >= n:
                found[word[:n]] += often
    return {*found, *(stem + DENSE for stem, often in found.items() if often * CHARS_PER_HIT >= len(text))}


def _gain(stem: str, toxic: int, clean: int, rate: float) -> float:
    """Log-likelihood that a stem's texts gain when they get a rate of their own."""
    own = (toxic + 0.5) / (toxic + clean + 1)
    if own <= rate or toxic < (LEAST_DENSE_SHARE if stem.endswith(DENSE) else LEAST_SHARE) * (toxic + clean):
        return 0.0
    return toxic * math.log(own / rate) + clean * math.log((1 - own) / (1 - rate))


def learn_stems(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> list[str]:
    """Insult stems that labelled texts show beyond those of INSULTS.

    ``labelled`` must be bounded (see :func:`labelled_sample`).  Tasks count in
    how many texts of either label each stem stands.  Of those that mark toxic
    texts, the one that explains most unexplained toxic texts is taken again
    and again, so that names and phrases that copies of one text share don't
    become insults.  Rows without text or label are left out.
    """
    rows = labelled.select(column(labelled, text_col).alias("text"), (column(labelled, toxic_col) == 1).alias("toxic")).dropna().distinct()
    rows = pin(rows, "labelled")
    known = ClauseScorer()
    totals = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if not totals.get(True) or not totals.get(False):
        return []
    rate = totals[True] / sum(totals.values())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found[toxic].update(_stems_of(text.as_py()))
        stems = [*found[True].keys() | found[False].keys()]
        yield pa.record_batch([pa.array(stems, pa.string()), *(pa.array([found[k][s] for s in stems], pa.int64()) for k in (True, False))], ["stem", "toxic", "clean"])

    counts = rows.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    likely = counts.where((F.col("toxic") >= 4) & (F.col("toxic") > F.col("clean")))
    clean = {row["stem"]: row["clean"] for row in likely.collect() if _gain(row["stem"], row["toxic"], row["clean"], rate) >= LEAST_GAIN}

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column(0)]
            found = [[] if known.score(text) else sorted(_stems_of(text) & clean.keys()) for text in texts]
            yield pa.record_batch([pa.array(found, pa.list_(pa.string()))], ["stems"])

    unexplained = [set(row["stems"]) for row in rows.where("toxic").select("text").mapInArrow(matched, "stems array<string>").collect()]
    learned: list[str] = []
    while True:
        toxic = Counter(stem for stems in unexplained for stem in stems)
        best = max(toxic, key=lambda stem: (_gain(stem, toxic[stem], clean[stem], rate), not stem.endswith(DENSE), len(stem), stem), default=None)
        if best is None or _gain(best, toxic[best], clean[best], rate) < LEAST_GAIN:
            return sorted({stem.removesuffix(DENSE) for stem in learned})
        learned.append(best)
        unexplained = [stems for stems in unexplained if best not in stems]


def labelled_sample(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic", rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts, chosen by a hash of their id.

    Only ids and labels of the sample are sent to the documents' tasks.
    """
    chosen = (
        labels.select(column(labels, id_col).alias("_id"), column(labels, toxic_col).alias("toxic")).dropna().distinct()
        .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(rows)
    )
    return documents.join(F.broadcast(chosen), column(documents, id_col) == F.col("_id")).select(column(documents, text_col).alias("text"), F.col("toxic").alias("toxic"))


def held_out(id_column: Column) -> Column:
    """Rows that nothing is learned from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Callable[[Column], Column]:
    """Learns from ``labels`` of the rows that aren't held out, and returns the
    column function that gives a text's score from 0 to 1.  Null and empty
    texts score 0."""
    training = labels.where(~held_out(column(labels, id_col)))
    learned = learn_stems(labelled_sample(documents, training, id_col, text_col))

    key = uuid.uuid4().hex

    def build():
        scorer = once_per_worker(key, lambda: ClauseScorer(learned))
        return lambda text: (scorer.score(text),)

    score = text_udf(build, "score: double")
    return lambda text: score(text)["score"]


def toxicity_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, ``score`` and ``predicted`` (1 from THRESHOLD on) of each row."""
    score = toxicity(documents, labels, id_col, text_col)
    own = column(documents, id_col)
    return documents.select(own, held_out(own).alias("held_out"), score(column(documents, text_col)).alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents below THRESHOLD, with their own columns."""
    name = free_name(documents, "_score")
    return documents.withColumn(name, toxicity(documents, labels, id_col, text_col)(column(documents, text_col))).where(F.col(name) < THRESHOLD).drop(name)

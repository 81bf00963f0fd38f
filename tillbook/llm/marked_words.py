"""SentencePiece BPE encoding and decoding with a table of distinct words.

A text becomes words that begin with white-space markers.  Where no piece of
the vocabulary holds a marker behind another character, no merge crosses into
the next word, so each word is segmented on its own.  Every task keeps a table
of the distinct words of its texts: a word is segmented when it first occurs,
and the texts get their ids back from the table in the order of their words.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tillbook.llm.common import column, once_per_worker, text_udf

#: Stands for a space, and before the first word.
MARKER = "▁"
#: Distinct words of under 100 characters that a task's table holds before it starts afresh.
TABLE_WORDS = 400_000
#: Characters up to which a word's pairs are looked through again after each merge.
SHORT = 40
#: The cost of a pair that is no piece.
NEVER = float("inf")

codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class Vocabulary:
    """Pieces with their scores, as plain values that travel to the tasks."""

    def __init__(self, path: str):
        library = SentencePieceProcessor(model_file=path)
        sample = "  a é　ﬁ\n b "
        if library.normalize(sample) != MARKER + sample.replace(" ", MARKER):
            raise ValueError(f"{path} changes texts before it encodes them, which isn't supported")
        every = range(library.get_piece_size())
        self.texts = [library.id_to_piece(i) for i in every]
        self.unknown = library.unk_id()
        self.silent = {i for i in every if library.is_control(i)}
        self.bytes = {i: int(self.texts[i][1:-1], 16) for i in every if library.is_byte(i)}
        plain = [i for i in every if i not in self.silent and i not in self.bytes and i != self.unknown]
        self.pieces = {self.texts[i]: (-library.get_score(i), i) for i in plain}
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in self.pieces):
            raise ValueError(f"{path} has pieces that reach into the next word, which isn't supported")


class WordTable(dict):
    """From a marked word to its ids as text, what they decode to, and their number."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.costs = {piece: cost for piece, (cost, _) in vocabulary.pieces.items()}
        self.plain = {i: piece.replace(MARKER, " ") for piece, (_, i) in vocabulary.pieces.items()}
        self.byte_ids = {value: i for i, value in vocabulary.bytes.items()}
        # A line end that no longer piece holds stands alone, so that words before it stay the same.
        alone = "" if any("\n" in piece for piece in vocabulary.pieces) else "\n"
        self.words = re.compile(f"{MARKER}*[^{MARKER}{alone}]+|{MARKER}+" + (f"|{alone}" if alone else ""))

    def __missing__(self, word: str) -> tuple[str, str, int]:
        ids = self.segment(word)
        entry = ",".join(map(str, ids)), self._text(ids), len(ids)
        if len(word) < 100:
            if len(self) >= TABLE_WORDS:
                self.clear()
            self[word] = entry
        return entry

    def segment(self, word: str) -> list[int]:
        """Ids of a word; characters without a piece become their bytes."""
        pieces, ids = self.vocabulary.pieces, []
        for piece in self._merged(list(word)) if len(word) <= SHORT else self._merged_by_heap(word):
            if known := pieces.get(piece):
                ids.append(known[1])
            elif self.byte_ids:
                ids.extend(self.byte_ids[value] for value in piece.encode())
            else:
                ids.append(self.vocabulary.unknown)
        return ids

    def _merged(self, parts: list[str]) -> list[str]:
        """Merges neighbours, best score first and leftmost first among equals."""
        cost = self.costs.get
        costs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (best := min(costs)) != NEVER:
            i = costs.index(best)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], NEVER)
        return parts

    def _merged_by_heap(self, word: str) -> list[str]:
        """The same for long words, in time that hardly outgrows their length."""
        costs, n = self.costs, len(word)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # end 0: merged away
        heap = [(costs[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in costs]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle == n or end[middle] != stop:
                continue  # one of the two has been merged since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
            for first, last in ((i, end[stop] if stop < n else 0), (before[i], stop)):
                if last and first >= 0 and (cost := costs.get(word[first:last])) is not None:
                    heapq.heappush(heap, (cost, first, last))
        return [word[i:stop] for i, stop in enumerate(end) if stop]

    def _text(self, ids: list[int]) -> str:
        """What the ids stand for, markers as spaces."""
        try:
            return "".join([self.plain[i] for i in ids])
        except KeyError:  # some ids are bytes or special
            pass
        v, parts, waiting = self.vocabulary, [], bytearray()
        for i in ids:
            if i in v.bytes:
                waiting.append(v.bytes[i])
                continue
            if waiting:
                parts.append(waiting.decode("utf-8", "each_byte"))
                waiting.clear()
            if i not in v.silent:
                parts.append(self.plain.get(i, " ⁇ "))
        return "".join([*parts, waiting.decode("utf-8", "each_byte")])

    def encoded(self, text: str) -> tuple[tuple[str, ...], tuple[str, ...], tuple[int, ...]]:
        """The table's entries for the words of a text, by position."""
        if not text:
            return (), (), ()
        words = self.words.findall(MARKER + text.replace(" ", MARKER))
        return tuple(zip(*map(self.__getitem__, words)))

    def encode(self, text: str) -> list[int]:
        return [int(i) for part in self.encoded(text)[0] for i in part.split(",")]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of any ids; the marker before the first word gives no space."""
        ids = [i for i in ids if i not in self.vocabulary.silent]
        text = self._text(ids)
        return text[1:] if ids and self.vocabulary.texts[ids[0]].startswith(MARKER) else text


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _shared_table(spark: SparkSession, model_path: str | None) -> Callable[[], WordTable]:
    """The model is read by the driver and broadcast; its size is that of the file."""
    key = uuid.uuid4().hex
    shared = spark.sparkContext.broadcast(Vocabulary(model_path or default_model_path()))
    return lambda: once_per_worker(key, lambda: WordTable(shared.value))


def piece_ids(spark: SparkSession, model_path: str | None = None) -> Callable[..., Column]:
    """Column function: the ids of a text as decimal numbers joined by commas."""
    table = _shared_table(spark, model_path)
    return text_udf(lambda: lambda text: (",".join(table().encoded(text)[0]),), "ids: string")


def round_trip_digest(spark: SparkSession, model_path: str | None = None) -> Callable[..., Column]:
    """Column function: encodes a text, decodes the ids and returns the struct
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text).  Null counts as an empty text."""
    table = _shared_table(spark, model_path)

    def build():
        words = table()

        def one(text: str) -> tuple[int, str, str]:
            ids, texts, counts = words.encoded(text)
            # The first word begins with the marker that stands for no space.
            return sum(counts), hashlib.sha256(",".join(ids).encode()).hexdigest(), hashlib.sha256("".join(texts)[1:].encode()).hexdigest()

        return one

    return text_udf(build, "n_tokens: long, ids_sha256: string, decoded_sha256: string")


def encoded_digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """``id_col`` and the digests of :func:`round_trip_digest` for each row.

    Repeated ids and texts give a row each; other columns are left out.
    """
    digest: Column = round_trip_digest(documents.sparkSession, model_path)(column(documents, text_col))
    return documents.select(column(documents, id_col), digest.alias("_d")).select(id_col, "_d.*")

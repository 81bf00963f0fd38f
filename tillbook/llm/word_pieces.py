"""Greedy word-piece token counts without building the pieces.

The vocabulary becomes a trie with two roots: word beginnings and
continuations.  Each node stores a failure link and how many pieces are
finished when it is taken, so a word's greedy longest-match token count is the
sum along one pass over its characters.
"""

from __future__ import annotations

import os
import uuid
from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.common import WORD, column, once_per_worker, text_udf

#: Distinct words that a task remembers before it starts afresh.
MEMO_WORDS = 500_000

_BEGIN, _CONTINUE, _NONE = 0, 1, -1


class LongestMatchCounter:
    """Counts greedy longest-match pieces of single words."""

    def __init__(self, beginnings: Iterable[str], continuations: Iterable[str]):
        self.step: list[dict[str, int]] = [{}, {}]
        final = {_BEGIN: False, _CONTINUE: False}
        for root, pieces in ((_BEGIN, beginnings), (_CONTINUE, continuations)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self.step[node]:
                        final[len(self.step)] = False
                        self.step[node][char] = len(self.step)
                        self.step.append({})
                    node = self.step[node][char]
                if node > _CONTINUE:
                    final[node] = True
        self.fail = [_NONE] * len(self.step)
        self.popped = [0] * len(self.step)
        queue = deque((_BEGIN, _CONTINUE))
        while queue:
            node = queue.popleft()
            for char, child in self.step[node].items():
                queue.append(child)
                if final[child]:
                    self.fail[child], self.popped[child] = _CONTINUE, 1
                    continue
                at, count = self.fail[node], self.popped[node]
                while at != _NONE and char not in self.step[at]:
                    at, count = self.fail[at], count + self.popped[at]
                if at != _NONE:
                    self.fail[child], self.popped[child] = self.step[at][char], count

    def count(self, word: str) -> int:
        """Pieces of a word; 0 if the vocabulary can't cover it."""
        step, fail, popped = self.step, self.fail, self.popped
        node = total = 0
        for char in word:
            while (after := step[node].get(char)) is None:
                total += popped[node]
                node = fail[node]
                if node == _NONE:
                    return 0
            node = after
        while node != _CONTINUE:
            total += popped[node]
            node = fail[node]
            if node == _NONE:
                return 0
        return total


def load_pieces(path: str) -> tuple[list[str], list[str]]:
    """Word beginnings (stored behind a word mark) and continuations of a
    SentencePiece model; control, byte and white-space pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    mark, begin, within = "▁", [], []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or mark in piece[1:] or piece == mark:
            continue
        (begin if piece[0] == mark else within).append(piece.lstrip(mark))
    return begin, within


def word_starts(beginnings: Iterable[str], continuations: Iterable[str]) -> set[str]:
    """All pieces that a word may start with: beginnings, and continuations for
    words that no beginning fits.  A continuation behind a beginning is left out,
    so that the longest match never prefers it to that beginning."""
    starts = set(beginnings)
    return starts | {piece for piece in continuations if not any(piece[:n] in starts for n in range(1, len(piece) + 1))}


def piece_counts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """``id_col``, ``n_words``, ``n_pieces`` and ``n_unknown`` for each row.

    Words are runs of non-white-space.  A word the vocabulary can't cover is
    one unknown token: it adds one to ``n_pieces`` and to ``n_unknown``.  A
    word may begin with a continuation piece where no beginning fits.  Null
    and empty texts count zero words; repeated ids give a row each.
    """
    spark: SparkSession = documents.sparkSession
    begin, within = load_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    key = uuid.uuid4().hex
    shared = spark.sparkContext.broadcast((sorted(word_starts(begin, within)), sorted(within)))

    def build():
        counter = once_per_worker(key, lambda: LongestMatchCounter(*shared.value))
        memo: dict[str, int] = {}

        def one(text: str) -> tuple[int, int, int]:
            words = WORD.findall(text)
            counts = []
            for word in words:
                if (n := memo.get(word)) is None:
                    n = counter.count(word)
                    if len(word) < 100:
                        if len(memo) >= MEMO_WORDS:
                            memo.clear()
                        memo[word] = n
                counts.append(n)
            unknown = counts.count(0)
            return len(words), sum(counts) + unknown, unknown

        return one

    count = text_udf(build, "n_words: long, n_pieces: long, n_unknown: long")
    return documents.select(column(documents, id_col), count(column(documents, text_col)).alias("_c")).select(id_col, "_c.*")

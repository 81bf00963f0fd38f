"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens.  A minimal perfect hash over the vocabulary
answers those that are vocabulary entries as a whole; the others are merged
from single bytes with a heap over a doubly linked list, lowest rank first and
leftmost first among equals.  Both tiers run once per distinct pre-token of a
task's recent texts.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import uuid
from collections.abc import Callable, Iterable
from itertools import chain

import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.llm.common import column, once_per_worker, text_udf

#: How the vocabulary's texts are cut into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space.  A run of other characters with at most one space before
# it is cut by SPLIT_PATTERN in the same way wherever it stands.
_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Distinct chunks of under 100 characters that a worker remembers before it starts afresh, about 280 bytes each.
MEMO_CHUNKS = 200_000
#: Slots, a byte each, that show which chunks came before: only those that come again are remembered.
SEEN_SLOTS = 1 << 21


class PerfectIndex:
    """Minimal perfect hash from the n keys of a vocabulary to their ids.

    Keys are dealt to buckets; each bucket, largest first, gets the smallest
    displacement that sends its keys to free slots.  Buckets of one key store
    their slot itself, as -1 - slot.
    """

    def __init__(self, entries: dict[bytes, int]):
        self.size = len(entries)
        self.buckets = max(1, self.size // 3)
        grouped: list[list[bytes]] = [[] for _ in range(self.buckets)]
        for key in entries:
            grouped[xxhash.xxh3_64_intdigest(key) % self.buckets].append(key)
        self.shift = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.ids = [0] * self.size
        free = None
        for bucket in sorted(range(self.buckets), key=lambda b: (-len(grouped[b]), b)):
            keys = grouped[bucket]
            if not keys:
                break
            if len(keys) == 1:
                free = free or iter([slot for slot, key in enumerate(self.keys) if key is None])
                slots = [next(free)]
                self.shift[bucket] = -1 - slots[0]
            else:
                shift = 0
                while True:
                    slots = [self._slot(key, shift) for key in keys]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    shift += 1
                self.shift[bucket] = shift
            for key, slot in zip(keys, slots, strict=True):
                self.keys[slot], self.ids[slot] = key, entries[key]

    def _slot(self, key: bytes, shift: int) -> int:
        return xxhash.xxh3_64_intdigest(key, shift + 1) % self.size

    def get(self, key: bytes) -> int | None:
        """The key's id, or None for anything outside the vocabulary."""
        if not self.size:
            return None
        shift = self.shift[xxhash.xxh3_64_intdigest(key) % self.buckets]
        slot = -1 - shift if shift < 0 else self._slot(key, shift)
        return self.ids[slot] if self.keys[slot] == key else None


class BytePairCodec:
    """Encodes texts to ids and ids back to bytes by a rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.index = PerfectIndex(ranks)
        self.split = regex.compile(pattern)
        self.coarse = pattern == SPLIT_PATTERN
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.memo: dict[str, tuple[int, ...]] = {}
        self.seen = bytearray(SEEN_SLOTS)

    def merge(self, token: bytes) -> list[int]:
        """Ids of a token outside the vocabulary, merged pair by pair."""
        ranks, n = self.ranks, len(token)
        end = list(range(1, n + 1))  # of the piece that starts at each position; 0: merged away
        before = list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get(token[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle == n or ranks.get(token[i : end[middle]]) != rank:
                continue  # one of the two has been merged since
            after = end[middle]
            end[i], end[middle] = after, 0
            if after < n:
                before[after] = i
                if (rank := ranks.get(token[i : end[after]])) is not None:
                    heapq.heappush(heap, (rank, i))
            if (left := before[i]) >= 0 and (rank := ranks.get(token[left:after])) is not None:
                heapq.heappush(heap, (rank, left))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[token[i : end[i]]])
            i = end[i]
        return ids

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        parts = self.split.findall(chunk)
        if len(parts) > 1:
            ids = tuple(chain.from_iterable(self.memo.get(part) or self._chunk(part) for part in parts))
        else:
            token = chunk.encode()
            whole = self.index.get(token)
            ids = tuple(self.merge(token)) if whole is None else (whole,)
        if len(chunk) < 100:
            slot = hash(chunk) % SEEN_SLOTS
            if self.seen[slot]:
                if len(self.memo) >= MEMO_CHUNKS:
                    self.memo.clear()
                    self.seen = bytearray(SEEN_SLOTS)
                self.memo[chunk] = ids
            self.seen[slot] = 1
        return ids

    def encode(self, text: str) -> list[int]:
        known, chunk = self.memo.get, self._chunk
        parts = _CHUNK.findall(text) if self.coarse else [text]
        found = [known(part) or chunk(part) for part in parts]
        return list(chain.from_iterable(found))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def round_trip_digest(spark: SparkSession, ranks_path: str | None = None) -> Callable[..., Column]:
    """Column function: encodes a text, decodes the ids and returns the struct
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes).  Null counts as an empty text.

    The rank table is read by the driver and broadcast; its size is that of
    the vocabulary file.
    """
    key = uuid.uuid4().hex
    shared = spark.sparkContext.broadcast(load_ranks(ranks_path or default_ranks_path()))

    def build():
        codec = once_per_worker(key, lambda: BytePairCodec(shared.value))
        decimal = {i: str(i) for i in codec.pieces}

        def one(text: str) -> tuple[int, str, str]:
            ids = codec.encode(text)
            joined = " ".join(map(decimal.__getitem__, ids)).encode()
            return len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

        return one

    return text_udf(build, "n_tokens: long, ids_sha256: string, decoded_sha256: string")


def encoded_digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``id_col`` and the digests of :func:`round_trip_digest` for each row.

    Repeated ids and texts give a row each; other columns are left out.
    """
    digest: Column = round_trip_digest(documents.sparkSession, ranks_path)(column(documents, text_col))
    return documents.select(column(documents, id_col), digest.alias("_d")).select(id_col, "_d.*")

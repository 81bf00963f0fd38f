"""Exact n-gram Jaccard join by partitioned signatures.

A document's set is its distinct word shingles, as 64-bit hashes.  Two sets of
similarity t or more differ in at most H = (1 - t) / (1 + t) * (their sizes)
shingles.  Within a band of sizes the hash universe is cut into segments, so
that by the pigeonhole principle similar sets agree in a whole segment, or in
all but one shingle of a segment that also has its one-deletion neighbours
indexed.  How many segments get neighbours is decided by cost.  There are a few
segments more than that needs, so every set may leave out its smallest ones, in
which sets would agree by chance.

Most signatures occur once.  So tasks exchange them in shortened form, sorted
and compressed, a few bytes each, and only those that repeat become rows.

Sets that agree somewhere are candidates.  Each group of candidates is compared
with its best connected member; the few that aren't similar to that one are
compared with the rest of their group in blocks.  So every similar pair ends up
in one component, and no group's pairs are all written out.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.common import column, forget_earlier_jobs, free_name, give_memory_back, leaving_no_memory, lower_ascii
from tillbook.operators.components import components
from tillbook.session import pin, pinned_meanwhile

#: Largest over smallest set size of a band.
BAND_RATIO = 1.4
#: Sets that a block compares with as many others.
BLOCK = 1000
#: Ids of texts to read again that are sent to all tasks at most; beyond that both meet in a shuffle.
MOST_BROADCAST = 2_000_000
#: Signatures that a task sorts and packs at once, and that one bucket holds about.
PACKED, BUCKET = 1 << 20, 1 << 20
#: Bits by which shortened signatures outnumber the texts' words, so that few agree by chance.
SPARE_BITS = 16

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one
    shingle, one without words has none."""
    found = lower_ascii(text).encode().split()  # bytes are split at ASCII white space only
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(found) - words + 1)
    out = np.full(n, min(words, len(found)), np.uint64)
    for k in range(min(words, len(found))):
        out = out * _A + hashes[k : k + n]
    out = np.sort(_mix(out))
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


class Partition:
    """How sets of each size band are cut into segments."""

    def __init__(self, similarity: float, texts_by_size: dict[int, int] | None = None):
        """``texts_by_size`` (roughly, by power of two of the size) only steers costs."""
        self.similarity = similarity
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(max(self.starts[-1] + 1, math.floor(self.starts[-1] * BAND_RATIO)))
        self.edges = np.array(self.starts)
        self.plans = [self._plan(low, high - 1, (texts_by_size or {}).get(low.bit_length(), 0)) for low, high in zip(self.starts, self.starts[1:])]

    def differences(self, largest: int) -> int:
        """Shingles in which two similar sets of up to this size can differ."""
        t = self.similarity
        return math.floor((1 - t) / (1 + t) * 2 * largest + 1e-9)

    def _plan(self, low: int, high: int, texts: int) -> tuple[int, int, int]:
        """Segments of a band, how many of them get one-deletion neighbours, and
        how many a set leaves out.

        Each with neighbours makes one segment fewer needed, so all get longer
        and agree less often by chance, at the price of a signature per shingle.
        Two sets leave out different segments at worst, so each one left out
        takes two more.
        """
        needed = self.differences(high) + 1

        def cost(plan: tuple[int, int, int]) -> float:
            """Signatures of a set, and sets that agree with it in a segment too small to tell them apart."""
            segments, loose, left_out = plan
            size = low / segments
            small = math.exp(-size) * (segments + loose * size)
            chance, beyond = math.exp(-small), small - left_out  # of so many small segments; those not left out
            for number in range(left_out):
                beyond += (left_out - number) * chance
                chance *= small / (number + 1)
            # Comparing a set takes all its shingles, each several times as long as a packed signature.
            return segments + loose * size + 3 * low * texts * max(beyond, 0) ** 2 / segments

        plans = []
        for share in (0, 0.25, 0.5, 1):
            for left_out in (0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128):
                segments = math.ceil((needed + 2 * left_out * (2 if share else 1)) / (1 + share))
                plans.append((segments, math.ceil(segments * share), left_out))
        return min(plans, key=cost)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Signatures of a set; similar sets that differ share at least one."""
        size = len(shingles)
        band = int(np.searchsorted(self.edges, size, side="right")) - 1
        mixed = _mix(shingles)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
        out = []
        # The larger of two sets decides on the band, so sets also enter those of larger similar sets.
        last = int(np.searchsorted(self.edges, size / self.similarity * (1 + 1e-9), side="right")) - 1
        for b in range(band, last + 1):
            segments, loose, left_out = self.plans[b]
            if self.differences(self.starts[b + 1] - 1) < 1:
                continue  # sets so small are only similar when they are equal
            cuts = (np.arange(1, segments) * (2.0**64 / segments)).astype(np.uint64)
            at = np.concatenate([[0], np.searchsorted(shingles, cuts), [size]])
            sizes = np.diff(at)
            tags = np.arange(segments, dtype=np.uint64) * _C + np.array([b + 1], np.uint64) * _A
            whole = sums[at[1:]] - sums[at[:-1]] + tags
            used = np.ones(segments, bool)
            used[np.argsort(sizes, kind="stable")[:left_out]] = False
            out.append(_mix(whole[used]))
            if loose:
                owner = np.repeat(np.arange(loose), sizes[:loose])
                fewer = whole[owner] - mixed[: at[loose]]
                out.append(_mix(fewer[used[owner]]))
        return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _spanning(links: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Of the links between ``size`` items, enough to connect what they connect."""
    root = list(range(size))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for a, b in links.tolist():
        x, y = top(a), top(b)
        if x != y:
            root[x] = y
            kept.append((a, b))
    return kept


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    percent = round(similarity * 10_000)
    return 10_000 * common >= percent * (a + b - common)


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for each value of the shingles' last bits: whether an odd number of
    shingles has it.  Two sets differ in at least as many shingles as their
    sketches do in bits."""
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(sketches: np.ndarray, length: int) -> np.ndarray:
    """Sketches (one a row) as if made with fewer bits."""
    while sketches.shape[1] > length:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def _different(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ."""
    left, right = (_folded(np.frombuffer(x, np.uint8)[None, :], min(len(a), len(b))) for x in (a, b))
    return int(np.bitwise_count(left ^ right).sum())


def _differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same for every row of ``a`` with every row of ``b``."""
    out = np.bitwise_count(a).sum(1, dtype=np.int64)[:, None] + np.bitwise_count(b).sum(1, dtype=np.int64)[None, :]
    for start in range(0, a.shape[1], 512):
        left, right = (np.unpackbits(x[:, start : start + 512], axis=1).astype(np.float32) for x in (a, b))
        out -= 2 * (left @ right.T).astype(np.int64)
    return out


def _most_different(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Shingles in which similar sets of these sizes can differ."""
    return np.floor((1 - similarity) / (1 + similarity) * (a + b) + 1e-6)


def _pressed(values: np.ndarray) -> bytes:
    """Small or slowly changing whole numbers, in one to five bytes each."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpressed(data: pa.Scalar, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)


def _identified(rows: DataFrame, partition: Partition, words: int, bits: int) -> DataFrame:
    """``id``, ``n`` and ``set`` of every text and, in rows with a ``bucket``, the
    first ``bits`` bits of the signatures with their owners.

    A task tells equal sets once: the first text of each also has the set's
    ``sketch`` and the ``pack`` and ``place`` that owners refer to.
    """
    low_bits = _low_bits(bits)
    schema = "id long, n long, set long, sketch binary, pack long, place long, bucket long, steps binary, owners binary"
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.binary() if part.endswith("binary") else pa.int64() for part in schema.split(", ")]

    def batch_of(size: int, **columns) -> pa.RecordBatch:
        return pa.record_batch([pa.array(columns[name], t) if name in columns else pa.nulls(size, t) for name, t in zip(names, types)], names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_earlier_jobs()
        seen: set[int] = set()
        waiting: list[np.ndarray] = []
        number = uuid.uuid4().int >> 65

        def pack() -> pa.RecordBatch:
            nonlocal number
            prints = (np.concatenate([np.zeros(0, np.uint64), *waiting]) >> np.uint64(64 - bits)).astype(np.int64)
            owners = np.repeat(np.arange(len(waiting)), [len(signatures) for signatures in waiting])
            waiting.clear()
            order = np.argsort(prints, kind="stable")
            prints, owners = prints[order], owners[order]
            buckets, starts = np.unique(prints >> low_bits, return_index=True)
            parts = list(zip(buckets.tolist(), np.split(prints, starts[1:]), np.split(owners, starts[1:]))) if len(buckets) else []
            own, number = number, uuid.uuid4().int >> 65
            return batch_of(
                len(parts), n=[len(part) for _, part, _ in parts], pack=[own] * len(parts), bucket=buckets,
                steps=[_pressed(np.diff(part, prepend=bucket << low_bits)) for bucket, part, _ in parts],
                owners=[_pressed(part) for _, _, part in parts],
            )

        for batch in batches:
            texts: list[tuple] = []
            size = sum(map(len, waiting))
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or "", words)
                known = set_id(shingles) if len(shingles) else None
                if known is None or known in seen:
                    texts.append((len(shingles), known, None, None, None))
                    continue
                seen.add(known)
                texts.append((len(shingles), known, sketch(shingles), number, len(waiting)))
                waiting.append(partition.signatures(shingles))
                size += len(waiting[-1])
                if size >= PACKED:
                    yield pack()
                    size = 0
            yield batch_of(len(texts), id=batch.column(0), **dict(zip(("n", "set", "sketch", "pack", "place"), zip(*texts))))
        yield pack()
        give_memory_back()

    return rows.mapInArrow(packed, schema)


def _low_bits(bits: int) -> int:
    """Bits of a shortened signature that don't tell its bucket."""
    return min(bits - 4, SPARE_BITS + BUCKET.bit_length() - 1)


def _repeated(packed: DataFrame, bits: int) -> DataFrame:
    """``signature``, ``pack`` and ``place`` of the owners of signatures that
    repeat; of those with the same owners in a bucket, one is enough."""
    low_bits = _low_bits(bits)

    @leaving_no_memory
    def repeated(table: pa.Table) -> pa.Table:
        start, counts = table["bucket"][0].as_py() << low_bits, table["n"].to_pylist()
        prints = np.concatenate([start + np.cumsum(_unpressed(steps, n)) for n, steps in zip(counts, table["steps"])])
        owners = np.concatenate([_unpressed(own, n) + (row << 32) for row, (n, own) in enumerate(zip(counts, table["owners"]))])
        for chosen in (lambda sizes, _: sizes > 1, _first_of_equal):
            order = np.argsort(prints, kind="stable")
            prints, owners = prints[order], owners[order]
            starts = np.flatnonzero(np.diff(prints, prepend=-1))
            sizes = np.diff(starts, append=len(prints))
            kept = np.repeat(chosen(sizes, np.add.reduceat(_mix(owners.astype(np.uint64) + _A), starts) if len(starts) else sizes), sizes)
            prints, owners = prints[kept], owners[kept]
        return pa.table({"signature": prints, "pack": table["pack"].to_numpy()[owners >> 32], "place": owners & 0xFFFFFFFF})

    return packed.groupBy("bucket").applyInArrow(repeated, "signature long, pack long, place long")


def _first_of_equal(sizes: np.ndarray, who: np.ndarray) -> np.ndarray:
    chosen = np.zeros(len(sizes), bool)
    chosen[np.unique(who, return_index=True)[1]] = True
    return chosen


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.9, words: int = 3) -> DataFrame:
    """Per document ``id_col``, ``n_shingles`` and ``component_id``, the smallest
    id that it reaches over links of ``similarity`` or more.

    Ids are whole numbers.  Documents without words are linked with nothing;
    equal sets are always linked.  Repeated rows keep a row each, and other
    columns are left out.
    """
    rows = documents.select(column(documents, id_col).cast("long").alias("id"), column(documents, text_col).alias("text"))
    size = F.length("text") / 6
    lengths = rows.groupBy(F.length(F.bin(size.cast("long"))).alias("bits")).agg(F.count(F.lit(1)).alias("texts"), F.sum(size).alias("words")).collect()  # at most 64 rows
    partition = Partition(similarity, {row["bits"]: row["texts"] for row in lengths if row["bits"]})

    bits = 40 if not lengths else min(60, SPARE_BITS + math.ceil(math.log2(2 + 2 * sum(row["words"] or 0 for row in lengths))))
    # Packed signatures take more room than all that follows, so they go as soon as the repeated ones are known.
    with pinned_meanwhile(_identified(rows, partition, words, bits), "identified") as identified:
        base = pin(identified.where("bucket is null").select("id", "n", "set", "sketch"), "sets")
        shared = _repeated(identified.where("bucket is not null").select("bucket", "n", "pack", "steps", "owners"), bits)
        owners = identified.where("place is not null").select("pack", "place", "set")
        found = pin(shared.join(owners, ["pack", "place"]).select("set", "signature").distinct(), "found")
    # Of signatures that the same sets share, one is enough.
    same = found.groupBy("signature").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set")).alias("who")).where("n > 1")
    members = pin(found.join(same.groupBy("n", "who").agg(F.min("signature").alias("signature")).select("signature"), "signature"), "candidates")
    sharers = members.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    # The set that shares most is nearest to all others of its group; it stands for every signature it has.
    popular = members.join(sharers, "signature").groupBy("set").agg(F.sum("n").alias("rank"))
    centres = members.join(popular, "set").groupBy("signature").agg(F.max(F.struct("rank", "set"))["set"].alias("centre"))
    pairs = pin(members.join(centres, "signature").where("set != centre").select("set", "centre").distinct(), "pairs")

    wanted = pairs.select("set").union(pairs.select("centre")).distinct()
    first = pin(base.join(wanted, "set", "left_semi").groupBy("set").agg(F.min("id").alias("id"), F.min("n").alias("n"), F.max("sketch").alias("sketch")), "first")

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_earlier_jobs()
        for batch in (whole.slice(start, 500) for whole in batches for start in range(0, whole.num_rows, 500)):
            made = [(known, s) for known, text in zip(batch.column(0).to_pylist(), batch.column(1)) if len(s := shingle_set(text.as_py() or "", words)) and set_id(s) == known]
            yield pa.record_batch([pa.array([known for known, _ in made], pa.int64()), _lists([s for _, s in made])], ["set", "shingles"])
        give_memory_back()

    def shingles_of(wanted: DataFrame) -> DataFrame:
        """Shingles of sets, from the texts; a short list of ids goes to the
        texts, beyond that both meet in a shuffle."""
        ids = pin(first.join(wanted.distinct(), "set", "left_semi").select("set", "id"), "ids")
        chosen = rows.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids, "id").select("set", "text")
        out = pin(chosen.mapInArrow(taken, "set long, shingles array<long>"), "shingles")
        return out if out.count() <= ids.count() else pin(out.dropDuplicates(["set"]), "shingles")  # rows that repeat an id

    sketches = first.select("set", "n", "sketch")

    @F.arrow_udf("boolean")
    def possible(left: pa.Array, left_n: pa.Array, right: pa.Array, right_n: pa.Array) -> pa.Array:
        most = _most_different(left_n.to_numpy(), right_n.to_numpy(), similarity)
        return pa.array([_different(a.as_py(), b.as_py()) <= m for a, b, m in zip(left, right, most, strict=True)], pa.bool_())

    common, percent = F.size(F.array_intersect("shingles", "_shingles")), round(similarity * 10_000)
    linked = 10_000 * common.cast("long") >= percent * (F.size("shingles") + F.size("_shingles") - common)

    def centres_of(frame: DataFrame) -> DataFrame:
        return frame.toDF("centre", *(f"_{c}" for c in frame.columns[1:]))

    # Sketches rule out most pairs; only sets of the others are fetched and compared.
    sketched = pairs.join(sketches, "set").join(centres_of(sketches), "centre")
    near = pin(sketched.select("set", "centre", possible("sketch", "n", "_sketch", "_n").alias("near")), "near")
    close = near.where("near").select("set", "centre")
    sets = shingles_of(close.select("set").union(close.select("centre")))
    compared = close.join(sets, "set").join(centres_of(sets), "centre").select("set", "centre", linked.alias("linked"))
    compared = pin(compared.unionByName(near.where("not near").select("set", "centre", F.lit(False).alias("linked"))), "compared")
    links = compared.where("linked").select(F.col("set").alias("a"), F.col("centre").alias("b"))
    links = links.unionByName(_rest(compared, sketches, shingles_of, similarity))
    joined = base.select("id", "n", "set").join(components(links).select(F.col("node").alias("set"), "component"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    joined = pin(joined, "joined")
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return joined.join(smallest, "component", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _rest(compared: DataFrame, sketches: DataFrame, shingles_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Links of the sets that aren't similar to their group's centre with the
    other members, by blocks of at most about BLOCK sets on either side.  Only
    sets whose sketch is near another's of their block are compared in full."""
    sizes = (
        compared.groupBy("centre").agg(F.count(F.lit(1)).alias("all"), F.count_if(~F.col("linked")).alias("odd")).where("odd > 0 and all > 1")
        .select("centre", F.ceil(F.col("all") / BLOCK).alias("columns"), F.ceil(F.col("odd") / BLOCK).alias("rows"))
    )
    grouped = pin(compared.join(sizes, "centre"), "rest")
    part = lambda n: F.pmod(F.xxhash64("set"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = grouped.select("centre", "set", F.lit(False).alias("odd"), part("columns").alias("column"), each("rows").alias("row"))
    rows = grouped.where("not linked").select("centre", "set", F.lit(True).alias("odd"), part("rows").alias("row"), each("columns").alias("column"))
    # A set that stands on both sides of a block goes there once.
    places = columns.unionByName(rows).groupBy("centre", "set", "row", "column")
    places = places.agg(F.bool_or("odd").alias("left"), F.bool_or(~F.col("odd")).alias("right")).join(sketches, "set")

    @leaving_no_memory
    def narrow(table: pa.Table) -> pa.Table:
        ids, size = table["set"].to_numpy(), table["n"].to_numpy()
        on_left, on_right = (table[side].to_numpy() for side in ("left", "right"))
        packed = table["sketch"].to_pylist()
        lengths = np.array([len(x) for x in packed])
        near = np.zeros((2, len(ids)), bool)
        for length in np.unique(lengths):
            left = np.flatnonzero(on_left & (lengths == length))
            for other in np.unique(lengths):
                if similarity * max(length, other) >= 2 * min(length, other):
                    continue  # sets of such different sizes aren't similar
                right = np.flatnonzero(on_right & (lengths == other))
                if len(left) and len(right):
                    a, b = (_folded(np.frombuffer(b"".join(packed[i] for i in side), np.uint8).reshape(len(side), -1), min(length, other)) for side in (left, right))
                    found = _differences(a, b) <= _most_different(size[left][:, None], size[right][None, :], similarity)
                    found &= ids[left][:, None] != ids[right][None, :]
                    near[0, left] |= found.any(1)
                    near[1, right] |= found.any(0)
        table = table.select(["centre", "row", "column", "set"]).append_column("left", pa.array(near[0])).append_column("right", pa.array(near[1]))
        return table.filter(pa.array(near.any(0)))

    kept = pin(places.groupBy("centre", "row", "column").applyInArrow(narrow, "centre long, row long, column long, set long, left boolean, right boolean"), "blocks")
    blocks = kept.join(shingles_of(kept.select("set")), "set")

    @leaving_no_memory
    def compare(table: pa.Table) -> pa.Table:
        on_left, on_right = table["left"].to_numpy(), table["right"].to_numpy()
        ids, lists = table["set"].to_numpy(), table["shingles"].combine_chunks()
        ends, tokens = lists.offsets.to_numpy(), lists.values.to_numpy()
        size = np.diff(ends)
        owner = np.repeat(np.arange(len(ids)), size)
        tokens = tokens[ends[0] : ends[-1]]
        left, right = np.flatnonzero(on_left), np.flatnonzero(on_right)
        left_place, right_place = np.cumsum(on_left) - 1, np.cumsum(on_right) - 1
        names, at = np.unique(tokens, return_inverse=True)
        both = (np.bincount(at, on_left[owner], len(names)) > 0) & (np.bincount(at, on_right[owner], len(names)) > 0)
        number = np.cumsum(both) - 1
        common = np.zeros((len(left), len(right)), np.float32)
        kept = both[at]
        at, owner = number[at[kept]], owner[kept]
        for start in range(0, int(both.sum()), 4096):
            now = (at >= start) & (at < start + 4096)
            a, b = (np.zeros((len(x), 4096), np.float32) for x in (left, right))
            for matrix, side, place in ((a, on_left, left_place), (b, on_right, right_place)):
                mine = now & side[owner]
                matrix[place[owner[mine]], at[mine] - start] = 1
            common += a @ b.T
        near = np.argwhere(_similar(common.astype(np.int64), size[left][:, None], size[right][None, :], similarity))
        pairs = np.stack([left[near[:, 0]], right[near[:, 1]]], 1)
        chosen = np.array(_spanning(pairs, len(ids)), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(ids[chosen[:, 0]], pa.int64()), "b": pa.array(ids[chosen[:, 1]], pa.int64())})

    return blocks.groupBy("centre", "row", "column").applyInArrow(compare, "a long, b long")


def one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each component, with its own columns: the one with the
    smallest id.  Of rows that repeat that id, one stays; rows without an id stay."""
    groups = similar_groups(documents, id_col, text_col, **options)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias(free_name(documents, "_id"))).distinct()
    own = column(documents, id_col)
    kept = documents.join(first, own == first[first.columns[0]], "left_semi")
    return kept.dropDuplicates([id_col]).unionByName(documents.where(own.isNull()))

"""Main text of web pages, with a suffix array over each host's pages.

A page is cut into blocks, and each block lies in the marked-up article, in
marked-up surroundings (menus, footers, adverts, forms, comments and so on) or
in neither.  Text that pages of a host repeat is boilerplate: their token streams
are concatenated, a suffix array finds the runs of RUN words that stand on
several pages, and covered words go.  The main text is what holds more of a
page's own words: its article or its open text.

Markup only tells how often a run must stand.  Outside articles two pages are
enough.  Stories quote each other, so inside articles a run is boilerplate when
at least half of the host's different articles have it; and an article that such
runs mostly make up is another version of a story, which stays whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.common import column
from tillbook.llm.url_lists import url_parts

#: Words of a repeated run, a power of two; a shorter block counts as one run.
RUN = 16
#: Pages of a host that must share a run outside articles to make it boilerplate.
LEAST_PAGES = 2
#: Different articles that must share a run at least, however few the host has.
LEAST_ARTICLES = 3
#: Characters of HTML whose streams one task concatenates; hosts of more are dealt to several.
HOST_SHARD = 8_000_000

#: A card is an article element inside surroundings: it counts when a page has no other text.
ARTICLE, AROUND, OPEN, CARD = 0, 1, 2, 3

_PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title|head)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_SPACES = frozenset("br td th option button img".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_AROUND_TAGS = frozenset("nav footer aside form menu dialog button".split())
_AROUND_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|sidebar|footer|site-header"""
    r"""|cookies?|consent|notice|popup|modal|newsletter|subscribe|social|share|related|recommended|comments?|replies|widget|complementary|contentinfo|search)(?![a-z])""",
    re.I,
)
_MAIN_ROLE = re.compile(r"""\b(?:role\s*=\s*["']?main|itemprop\s*=\s*["']?articleBody)\b""", re.I)
_BLANK = re.compile(r"\s+")


def page_blocks(source: str) -> list[tuple[int, str]]:
    """Where each block lies, and its text, in page order; empty ones are left out."""
    blocks: list[tuple[int, str]] = []
    inside: list[list] = []  # open elements that set a zone: name, depth of that name, zone
    text: list[str] = []

    def close() -> None:
        if text:
            joined = _BLANK.sub(" ", html.unescape("".join(text))).strip()
            if joined:
                blocks.append((inside[-1][2] if inside else OPEN, joined))
            text.clear()

    at = 0
    for piece in _PIECE.finditer(source):
        if piece.start() > at:
            text.append(source[at : piece.start()])
        at = piece.end()
        name = (piece[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            close()
        elif name in _SPACES:
            text.append(" ")
        if piece[2]:
            for depth in range(len(inside) - 1, -1, -1):
                if inside[depth][0] == name:
                    inside[depth][1] -= 1
                    if not inside[depth][1]:
                        close()
                        del inside[depth:]
                    break
            continue
        if name in _VOID:
            continue
        attributes = piece[4]
        in_article = any(zone[2] == ARTICLE for zone in inside)
        around = inside and inside[-1][2] in (AROUND, CARD)
        if name == "article" and around and not in_article:
            close()
            inside.append([name, 1, CARD])
        elif name in ("article", "main") and not (around and in_article) or attributes and _MAIN_ROLE.search(attributes):
            close()
            inside.append([name, 1, ARTICLE])
        elif name in _AROUND_TAGS or name == "header" and not in_article or attributes and name in _BLOCKS and _AROUND_NAMES.search(attributes):
            close()
            inside.append([name, 1, AROUND])
        else:
            for zone in reversed(inside):
                if zone[0] == name:
                    zone[1] += 1
                    break
    text.append(source[at:])
    close()
    return blocks


def _laid_out(blocks: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The concatenated stream of blocks (lists of words) as numbers, where runs of
    RUN words start in it, and a hash of each run.

    Short blocks are filled up with zeros, and a mark of its own ends each block,
    so that no run crosses it.
    """
    names: dict[str, int] = {}
    codes: list[int] = []
    ends = np.zeros(len(blocks), np.int64)
    for number, words in enumerate(blocks):
        codes += [names.setdefault(word, len(names) + 1) for word in words]
        codes += [0] * (RUN - len(words))
        ends[number] = len(codes)
        codes.append(0)
    stream = np.array(codes, np.int64)
    hashes = np.append(np.zeros(1, np.uint64), np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names)))[stream]
    stream[ends] = -1 - np.arange(len(ends))
    starts = np.flatnonzero(np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(stream)) >= RUN)
    runs = np.zeros(max(0, len(stream) - RUN + 1), np.uint64)
    for k in range(RUN):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    return stream, starts, runs[starts].view(np.int64)


def _windows(words: list[str]) -> np.ndarray:
    """Hashes of a block's runs of RUN words."""
    return _laid_out([words])[2]


def repeated_runs(streams: list[tuple[int, list[str]]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of RUN words in blocks (page number, words), as hashes, and
    on how many distinct pages each stands.

    Ranks of suffixes by their first word are doubled to 2, 4, ... RUN words;
    equal suffixes then lie next to each other in the suffix array.
    """
    if not streams:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    stream, starts, run = _laid_out([words for _, words in streams])
    page = np.repeat([page for page, _ in streams], [max(1, len(words) - RUN + 1) for _, words in streams])
    rank = np.unique(stream, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < RUN:
        follow = np.append(rank[length:], np.zeros(min(length, len(rank)), np.int64))
        rank = np.unique(rank * (rank.max() + 1) + follow, return_inverse=True)[1].astype(np.int64)
        length *= 2
    rank = rank[starts]
    suffixes = np.lexsort((page, rank))
    rank, page, run = rank[suffixes], page[suffixes], run[suffixes]
    first = np.append(True, rank[1:] != rank[:-1])
    new_page = first | np.append(True, page[1:] != page[:-1])
    return run[first], np.add.reduceat(new_page.astype(np.int64), np.flatnonzero(first))


def without_runs(pages: list[list[str]], known: np.ndarray) -> list[list[str]]:
    """The blocks of each page without words that lie in a known run."""
    if not len(known) or not any(pages):
        return pages
    split = [block.split(" ") for blocks in pages for block in blocks]
    stream, starts, runs = _laid_out(split)
    found = starts[np.isin(runs, known)]
    edges = np.zeros(len(stream) + 1, np.int64)
    edges[found] += 1
    edges[found + RUN] -= 1
    covered = np.cumsum(edges) > 0
    out, at, number = [], 0, 0
    for blocks in pages:
        kept = []
        for block in blocks:
            words = split[number]
            gone = covered[at : at + len(words)]
            kept.append(" ".join(word for word, lost in zip(words, gone.tolist()) if not lost) if gone.any() else block)
            at += max(RUN, len(words)) + 1
            number += 1
        out.append([block for block in kept if block])
    return out


def _length(blocks: list[str]) -> int:
    return sum(map(len, blocks))


def own_articles(articles: list[list[str]]) -> list[list[str]]:
    """The articles of a host's pages (blocks of each) without what their pages' template put in."""
    different = {tuple(blocks) for blocks in articles if blocks}  # a story on several pages counts once
    if len(different) < LEAST_ARTICLES:
        return articles
    runs, often = repeated_runs([(number, block.split(" ")) for number, blocks in enumerate(different) for block in blocks])
    cleaned = without_runs(articles, runs[often >= max(LEAST_ARTICLES, len(different) / 2)])
    return [own if 2 * _length(own) >= _length(whole) else whole for whole, own in zip(articles, cleaned, strict=True)]


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of each page.

    Blocks are joined by an empty line.  Null and empty pages give an empty
    text.  Pages without a host are compared with each other.  Repeated rows
    keep a row each, and other columns are left out.
    """
    host = F.coalesce(url_parts(column(pages, url_col))[0], F.lit(""))
    rows = pages.select(column(pages, id_col).alias("id"), column(pages, url_col).alias("url"), host.alias("host"), column(pages, html_col).alias("html"))
    # Only hosts of more than a task's share are listed, so the list stays short.
    crowded = rows.groupBy("host").agg(F.ceil(F.sum(F.length("html")) / HOST_SHARD).alias("shards")).where("shards > 1")
    shard = F.pmod(F.xxhash64("id", "url"), F.coalesce("shards", F.lit(1)))
    rows = rows.join(F.broadcast(crowded), "host", "left").select("id", "url", "host", shard.alias("shard"), "html")
    kind, strings = rows.schema["id"].dataType.simpleString(), pa.list_(pa.string())

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [[text for zone, text in page_blocks(source.as_py() or "") if zone in (AROUND, OPEN)] for source in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(blocks, strings)], ["host", "shard", "blocks"])

    def runs(table: pa.Table) -> pa.Table:
        found, often = repeated_runs([(page, block.split(" ")) for page, blocks in enumerate(table["blocks"].to_pylist()) for block in blocks])
        here = table.select(["host", "shard"]).take(pa.array(np.zeros(len(found), np.int64)))
        return here.append_column("run", pa.array(found)).append_column("pages", pa.array(often))

    outside = rows.select("host", "shard", "html").mapInArrow(surroundings, "host string, shard long, blocks array<string>").where(F.size("blocks") > 0)
    found = outside.groupBy("host", "shard").applyInArrow(runs, "host string, shard long, run long, pages long")
    everywhere = F.sum("pages").over(Window.partitionBy("host", "run"))
    boilerplate = found.withColumn("pages", everywhere).where(F.col("pages") >= LEAST_PAGES).select("host", "shard", "run")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, free = [], []
            for source in batch.column(4):
                blocks = page_blocks(source.as_py() or "")
                free.append([text for zone, text in blocks if zone == OPEN])
                articles.append([text for zone, text in blocks if zone == ARTICLE] or [text for zone, text in blocks if zone == CARD and not free[-1]])
            yield pa.record_batch([*batch.columns[:4], pa.array(articles, strings), pa.array(free, strings)], ["id", "url", "host", "shard", "article", "free"])

    def clean(pages_here: pa.Table, runs_here: pa.Table) -> pa.Table:
        articles = own_articles(pages_here["article"].to_pylist())
        free = without_runs(pages_here["free"].to_pylist(), runs_here["run"].to_numpy())
        texts = ["\n\n".join(max(both, key=_length)) for both in zip(articles, free, strict=True)]
        return pa.table({"id": pages_here["id"], "url": pages_here["url"], "text": pa.array(texts, pa.string())})

    parsed = rows.mapInArrow(parse, f"id {kind}, url string, host string, shard long, article array<string>, free array<string>")
    cleaned = parsed.groupBy("host", "shard").cogroup(boilerplate.groupBy("host", "shard")).applyInArrow(clean, f"id {kind}, url string, text string")
    return cleaned.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))

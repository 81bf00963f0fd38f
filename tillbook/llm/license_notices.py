"""License scan: short notices found with a bounded number of edits.

A notice that may hold k edits is cut into k + 1 pieces; by the pigeonhole
principle one piece stands in the text unchanged.  An automaton finds the
pieces of all notices in one pass, and around each find the regular expression
engine's bounded-error matching checks the whole notice and reports its span
and edits.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tillbook.llm.common import column, lower_ascii, text_udf

#: Phrases that name a license where their words stand next to each other.
EXACT_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short notices as published, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "licensed under the apache license, version 2.0": "apache-2",
    "this work is licensed under the gnu general public license, version 3": "gpl-3",
    "this work is licensed under the gnu general public license, version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license, v. 2.0": "mpl-2",
    "redistribution and use in source and binary forms, with or without modification": "bsd",
    "licensed under cc by-nc 4.0": "cc-by-nc",
    "licensed under cc by-sa 4.0": "cc-by-sa",
    "licensed under a creative commons attribution 4.0 international license": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: One edit is allowed for so many characters of a notice, and MOST_EDITS at most.
CHARS_PER_EDIT, MOST_EDITS = 12, 5

#: Words of the exact phrases: digits, lower-case letters and everything beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A notice in a text: code points ``start`` to ``end``, and the edits it took."""

    label: str
    start: int
    end: int
    edits: int
    notice: str


class NoticeFinder:
    """Finds each notice with up to its number of edits (insertions, deletions
    and substitutions of characters)."""

    def __init__(self, notices: Mapping[str, str] = NOTICES):
        self.notices = list(notices.items())
        self.edits = [min(MOST_EDITS, len(text) // CHARS_PER_EDIT) for text, _ in self.notices]
        self.patterns = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (text, _) in enumerate(self.notices):
            k = self.edits[number]
            self.patterns.append(regex.compile(rf"(?b)(?:{regex.escape(text)}){{e<={k}}}"))
            cuts = [len(text) * i // (k + 1) for i in range(k + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, start))
        self.seeds = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.seeds.add_word(piece, (len(piece), owners))
        if pieces:
            self.seeds.make_automaton()

    def windows(self, plain: str) -> dict[int, list[tuple[int, int]]]:
        """Where each notice could stand: merged ranges around its seeds."""
        found: dict[int, list[tuple[int, int]]] = {}
        for last, (length, owners) in self.seeds.iter(plain) if self.notices else ():
            for number, offset in owners:
                k, start = self.edits[number], last - length + 1 - offset
                low, high = max(0, start - k), start + len(self.notices[number][0]) + k
                ranges = found.setdefault(number, [])
                if ranges and low <= ranges[-1][1]:
                    ranges[-1] = (min(low, ranges[-1][0]), max(high, ranges[-1][1]))
                else:
                    ranges.append((low, high))
        return found

    def find(self, text: str) -> list[Notice]:
        """Notices in a text by position; of overlapping ones with one label or
        of one kind the one with fewer edits stays."""
        plain = lower_ascii(text, blank=True)  # notices may run over lines
        found = []
        for number, ranges in self.windows(plain).items():
            notice, label = self.notices[number]
            for low, high in ranges:
                for match in self.patterns[number].finditer(plain, low, high):
                    found.append(Notice(label, *match.span(), sum(match.fuzzy_counts), notice))
        kept: list[Notice] = []
        for one in sorted(found, key=lambda f: (f.edits / len(f.notice), -len(f.notice), f.start)):
            if all(one.end <= other.start or one.start >= other.end for other in kept):
                kept.append(one)
        return sorted(kept, key=lambda f: f.start)


class PhraseFinder:
    """Places where the words of exact phrases stand next to each other."""

    def __init__(self, phrases: Mapping[str, str] = EXACT_PHRASES):
        self.patterns = [
            (label, phrase.split()[0], re.compile(rf"(?=((?<![^\x00-\x2F\x3A-\x60\x7B-\x7F]){_GAP.join(map(re.escape, phrase.split()))}(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])))"))
            for phrase, label in phrases.items()
        ]

    def find(self, lowered: str) -> list[tuple[int, str]]:
        """Word numbers (from 0) of the places, with their labels."""
        starts = sorted((m.start(), label) for label, first, pattern in self.patterns if first in lowered for m in pattern.finditer(lowered))
        out, words, at = [], 0, 0
        for start, label in starts:
            words += len(_WORD.findall(lowered[at:start]))
            at = start
            out.append((words, label))
        return out


def scan_notices(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = EXACT_PHRASES) -> DataFrame:
    """Per document: ``n_words``, the exact phrases' ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels``, then ``labels`` with those of the notices,
    ``score`` (1 for an unchanged notice or phrase, less for each edit, 0 without any)
    and ``spans`` (``start-end label edits`` joined by ``;``).

    Null texts count as empty.  Repeated rows keep a row each; other columns
    are left out.
    """
    notices, phrases = dict(notices), dict(phrases)

    def build():
        finder, exact = NoticeFinder(notices), PhraseFinder(phrases)

        def one(text: str) -> tuple:
            lowered = lower_ascii(text)
            places = exact.find(lowered)
            found = finder.find(text)
            base = {label for _, label in places}
            score = max([1.0 * bool(places), *(1 - f.edits / len(f.notice) for f in found)])
            return (
                len(_WORD.findall(lowered)), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                ",".join(sorted(base)), ",".join(sorted(base | {f.label for f in found})), score,
                ";".join(f"{f.start}-{f.end} {f.label} {f.edits}" for f in found),
            )

        return one

    scan = text_udf(build, "n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, labels: string, score: double, spans: string")
    return documents.select(column(documents, id_col), scan(column(documents, text_col)).alias("_s")).select(id_col, "_s.*")

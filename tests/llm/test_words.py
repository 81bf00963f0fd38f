"""Word operators against plain versions, over small and odd texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from conftest import assert_same_rows, data_dir, duckdb
from tillbook.llm import jobs, marked_words, source_divergence, spelling_variants

ODD = [None, "", " ", " \n\t", "a", "  two  spaces ", "Ünïcode 🙂 ▁ text\x00", "x" * 50_000, "one two three " * 5_000, "line\n\nline", "line\n\nline"]


def frame(spark, texts):
    """Texts with columns that clash with result columns."""
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, word string")


def test_marked_words_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=marked_words.default_model_path())
    rows = {r["doc_id"]: r for r in marked_words.encoded_digests(frame(spark, ODD)).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library.encode(text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert marked_words.encoded_digests(frame(spark, ODD).limit(0)).count() == 0


@pytest.mark.parametrize("short", [0, 40])
def test_words_are_segmented_like_whole_texts(monkeypatch, short):
    monkeypatch.setattr(marked_words, "SHORT", short)
    path, draw = marked_words.default_model_path(), random.Random(1)
    library, table = SentencePieceProcessor(model_file=path), marked_words.WordTable(marked_words.Vocabulary(path))
    for _ in range(5000):
        text = "".join(draw.choices("ab  'st \n\t▁\x85 é中1²🙂.,Z\x00th", k=draw.randint(0, 16)))
        assert table.encode(text) == library.encode(text)
        ids = draw.choices([0, 1, 2, 3, 198, 200, 210, 259, 264, 300, 28705, 28726], k=draw.randint(0, 6))
        assert table.decode(ids) == library.decode(ids)


def test_transducer_numbers_its_terms():
    draw = random.Random(2)
    for size in (0, 1, 5, 300):
        terms = sorted({"".join(draw.choices("abcé", k=draw.randint(1, 6))).encode() for _ in range(size)})
        transducer = source_divergence.Transducer.unpacked(source_divergence.Transducer.build(terms).packed())
        others = [t for _ in range(50) if (t := "".join(draw.choices("abcdé", k=draw.randint(1, 7))).encode()) not in terms]
        assert transducer.numbers(terms + others).tolist() == [*range(len(terms)), *[-1] * len(others)]
        # Equal endings are shared: no two states accept the same rest.
    ends = source_divergence.Transducer.build(sorted(a + b for a in (b"p", b"q", b"r") for b in (b"aa", b"ab", b"xyz")))
    assert len(ends.final) == 6


@pytest.mark.parametrize("small", [False, True])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_differences_match_reference_sql(spark, monkeypatch, folder, small):
    if small:  # many transducers, passes and blocks
        for name, value in (("TERMS", 150), ("PASS_BYTES", 9000), ("WIDTH", 64), ("SOURCES", 3), ("GATHERED", 500)):
            monkeypatch.setattr(source_divergence, name, value)
    base, con = os.path.join(data_dir(), folder), duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    assert_same_rows(jobs.source_differences(spark, base), con.execute(jobs.SOURCE_DIFFERENCES_SQL).fetchall())


def test_source_differences_without_terms(spark):
    documents = spark.createDataFrame([("a", "en", "s1", 1), (None, "en", "s2", 1), ("", "en", None, 1), ("b", None, "s1", 1)], "text string, lang string, source string, value int")
    got = sorted(map(tuple, source_divergence.divergence(documents).collect()))
    names = ["", "s1", "s2"]
    assert got == [("en", a, "pair", b, 0, 1 + [n for n in names if n != a].index(b)) for a in names for b in names if a != b]
    assert source_divergence.divergence(documents.limit(0)).count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(3)
    known = ["".join(draw.choices("abÉé", k=draw.randint(3, 7))) for _ in range(70)]
    texts = [None, "", "ab", " ".join(draw.choices(known, [5**draw.randint(0, 4) for _ in known], k=6000)), "AAB,aab-aab\naab", "aab9aabb_aabb 中aabb aabb"]
    counts = Counter()
    for text in texts:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            else:
                counts[run] += 1
                run = ""
    counts = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    expected = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit_apart(word, w))
        expected[word] = (near[0][1] if near and -near[0][0] >= 5 * n else None, n, len(near))
    got = {r["word"]: r for r in spelling_variants.spelling_variants(frame(spark, texts), least_length=3, least_count=2).collect()}
    assert {w: (r["form"], r["n"], r["n_near"]) for w, r in got.items()} == expected
    assert any(r["root"] not in (r["form"], w) for w, r in got.items())
    for word, row in got.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert row["root"] == root and row["form_n"] == (counts[row["form"]] if row["form"] else None)
    assert spelling_variants.spelling_variants(frame(spark, texts).limit(0)).count() == 0

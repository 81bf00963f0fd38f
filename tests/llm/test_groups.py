"""Joins, groups, mixes and URL lists against brute force, over small tables made up for the test."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm import mixing, shingle_join, url_lists, vector_groups
from tillbook.llm.common import leaving_no_memory
from tillbook.operators.components import components


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 260)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert all(got.get(n, n) == low for n, low in expected.items())


def test_packed_signatures_go_once_they_are_used(spark):
    texts = [(i, " ".join(f"w{(i // 2 * 7 + k) % 90}" for k in range(40))) for i in range(20)]
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    earlier = set(os.listdir(root))
    groups = shingle_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    left = {name.split("-")[0] for name in set(os.listdir(root)) - earlier}
    assert "found" in left and "identified" not in left
    assert {row["doc_id"]: row["component_id"] for row in groups.collect()} == {i: i // 2 * 2 for i in range(20)}


@pytest.mark.parametrize(("block", "words", "percent"), [(1000, 3, 90), (7, 5, 80), (7, 2, 50)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, block, words, percent):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n", "a", "A", "a b", "a b c", "b c"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([12, 25, 60, 130, 400]))
        for _ in range(draw.choice([2, 5, 30])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 25))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    words_of_all = " ".join(draw.choices(vocabulary, k=300)).split()
    texts += [" ".join(words_of_all[:k]) for k in (90, 160, 300)]  # one part of the other
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    sets = {i: ({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if (w := (t or "").lower().split()) else set()) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_groups(documents, words=words, similarity=percent / 100).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}
    kept = shingle_join.one_of_each_group(documents.union(documents.limit(3)), words=words, similarity=percent / 100)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values())) and kept.columns == documents.columns


def test_signatures_meet_under_every_allocation():
    """Similar sets share a signature also where one-deletion neighbours are used
    and segments left out, and their sketches don't rule them out."""
    draw = np.random.default_rng(3)
    partition = shingle_join.Partition(0.9, {bits: 10**12 for bits in range(40)})
    assert any(loose for _, loose, _ in partition.plans) and any(left_out for _, _, left_out in partition.plans)
    for _ in range(1500):
        size = int(draw.integers(8, 200))
        base = draw.integers(0, 2**63, size).astype(np.uint64)
        other = np.append(base[int(draw.integers(0, max(1, size // 12))) :], draw.integers(0, 2**63, int(draw.integers(0, 1 + size // 15))).astype(np.uint64))
        a, b = np.unique(base), np.unique(other)
        common = len(np.intersect1d(a, b))
        if 10 * common >= 9 * (len(a) + len(b) - common) and common < max(len(a), len(b)):
            assert len(np.intersect1d(partition.signatures(a), partition.signatures(b)))
        assert shingle_join._different(shingle_join.sketch(a), shingle_join.sketch(b)) <= len(a) + len(b) - 2 * common


def test_vector_groups_find_links(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((60, 16))
    vectors = [(c + draw.standard_normal(16) * 0.12).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0]] * 5 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    got = {r["vec_id"]: r for r in vector_groups.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int"), leaf_size=60).collect()}
    good = np.array(vectors[:-5])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    found = np.array([got[i]["n_links"] for i in range(len(good))])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.95 * near.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(good), len(vectors)))
    assert vector_groups.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_extreme_lengths(spark):
    rows = [(0, [1.0, 0.0]), (1, [1e-200, 1e-200]), (2, [1e200, 0.0]), (3, [1e200, 1e190]), (4, [5e-324, 5e-324])]
    got = vector_groups.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {0: (2, 0), 1: (1, 1), 2: (2, 0), 3: (2, 0), 4: (1, 1)}


def test_mix_meets_its_targets(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.choice([0, 3, 50, 400]), draw.choice(["a", "a", "a", "b", "c", "é", None]), "x") for i in range(600)] + [(600, None, "a", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.with_copies(documents).collect()
    assert len(got) == 601
    totals = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in ("a", "b", "c", "é", None)}
    level, weights = 0.0, dict(zip(totals, (5, 2, 1, 5, 2)))
    for _ in range(60):  # raises the level until all words are shared out
        full = {s for s in totals if level * weights[s] >= 2 * totals[s]}
        level = (1.5 * sum(totals.values()) - sum(2 * totals[s] for s in full)) / sum(weights[s] for s in totals if s not in full)
    for source, total in totals.items():
        own = [r for r in got if r["source"] == source]
        target = min(2 * total, level * weights[source])
        assert own[0]["source_size"] == total and own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 50
    assert {r["copies"] for r in got} <= {0, 1, 2}
    assert sorted(map(str, got)) == sorted(map(str, mixing.with_copies(documents).collect()))
    assert mixing.mixed(documents).columns == documents.columns and mixing.mixed(documents).count() == sum(r["copies"] for r in got)
    assert mixing.with_copies(documents.limit(0)).count() == 0


def test_captures_meet_the_entries_of_their_time(spark):
    draw, start = random.Random(6), datetime(2025, 1, 1)
    rules = ["a.example", "b.a.example", "a.example/x", "c.example/x/y", "Example/", ""]
    entries = [(draw.choice(["l1", "l2", None]), draw.choice(rules), start + timedelta(days=draw.randrange(30)), draw.choice(["add", "add", "remove", "?"]), 1) for _ in range(120)]
    urls = ["http://b.a.example/x/1", "https://A.example:80/", "http://c.example/x/y/z?q", "http://other.test/", "nonsense", None]
    captures = [(i, draw.choice(urls), start + timedelta(days=draw.randrange(32)) if i % 9 else None, "z") for i in range(150)]
    captures += captures[:3]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz, lists string"),
        spark.createDataFrame(entries, "list_name string, rule string, listed_at timestamp_ntz, action string, id int"),
    ).collect()
    assert len(got) == 153
    covers = {urls[0]: {"a.example", "b.a.example", "a.example/x", "example"}, urls[1]: {"a.example", "example"}, urls[2]: {"c.example/x/y", "example"}}
    for row in got:
        expected = set()
        for name in ("l1", "l2"):
            for rule in covers.get(row["url"], ()):
                past = [(at, action == "add") for n, r, at, action, _ in entries if n == name and r.lower().rstrip("/") == rule and action != "?" and row["fetched_at"] and at <= row["fetched_at"]]
                if past and min(added for at, added in past if at == max(past)[0]):
                    expected.add((name, rule))
        assert row["lists"] == sorted({n for n, _ in expected}) and row["rules"] == sorted({r for _, r in expected}) and row["blocked"] == bool(expected)


def test_rules_of_any_depth_match(spark):
    url = "http://h.g.f.e.d.c.b.example/One/two/three/four/five?q"
    day = datetime(2025, 1, 1)
    rules = ["h.g.f.e.d.c.b.example/one/two/three/four/five", "g.f.e.d.c.b.example", "b.example/one/two/three/four", "b.example/one/two/three/four/six"]
    entries = spark.createDataFrame([("adverts", rule, day, "add") for rule in rules], "list_name string, rule string, listed_at timestamp_ntz, action string")
    captures = spark.createDataFrame([(1, url, day)], "page_id long, url string, fetched_at timestamp_ntz")
    assert url_lists.judge_captures(captures, entries).first()["rules"] == sorted(rules[:3])
    assert not url_lists.judge_captures(captures, entries.limit(0)).first()["blocked"]


def test_group_functions_give_freed_memory_back():
    held = []

    def group(table: pa.Table) -> pa.Table:
        pieces = [bytearray(2000) for _ in range(100_000)]
        held.append(pieces.pop())  # the last piece keeps the allocator from shrinking by itself
        return table

    def resident() -> int:
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    before = resident()
    leaving_no_memory(group)(pa.table({"id": [1]}))
    assert resident() - before < 50_000_000

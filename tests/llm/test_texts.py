"""Text operators against plain versions, over small and odd texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
import regex
import tiktoken

from tillbook.llm import byte_pairs, license_notices, page_text, quality, toxicity, word_pieces
from tillbook.llm.common import WORD

ODD = [None, "", " \n\t", "a", "Ünïcode 🙂 text with spaces", "x" * 50_000, "one two three " * 5_000, "don't  stop\n\n now", "don't  stop\n\n now"]


def frame(spark, texts, lang="en"):
    """Texts with columns that clash with result columns."""
    rows = [(i, t, lang, "s", 1, True) for i, t in enumerate(texts)] + [(None, "an id is missing", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, kept boolean")


def test_byte_pairs_equal_the_library_and_round_trip(spark):
    ranks = byte_pairs.load_ranks(byte_pairs.default_ranks_path())
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r["doc_id"]: r for r in byte_pairs.encoded_digests(frame(spark, ODD)).collect()}
    assert len(rows) == len(ODD) + 1
    for i, text in enumerate(ODD):
        ids = known.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    codec, letters = byte_pairs.BytePairCodec(ranks), random.Random(1)
    for _ in range(3000):
        text = "".join(letters.choices("ab 'st  \n\t\x1c\x85 é中1²🙂.,Z", k=letters.randint(0, 14)))
        assert codec.encode(text) == known.encode_ordinary(text)


def test_only_chunks_that_come_again_are_remembered():
    codec = byte_pairs.BytePairCodec(byte_pairs.load_ranks(byte_pairs.default_ranks_path()))
    once = [codec.encode(f" q{i}x") for i in range(2000)]
    assert len(codec.memo) < 100 and " q" in codec.memo
    for _ in range(2):
        assert [codec.encode(f" q{i}x") for i in range(2000)] == once
    assert " q7x" in codec.memo


def test_word_piece_counts_equal_greedy_matching():
    draw = random.Random(2)

    def pieces():
        return {"".join(draw.choices("abc", k=draw.randint(1, 4))) for _ in range(6)}

    def greedy(word, begin, within):
        n = i = 0
        while i < len(word):
            end = next((j for j in range(len(word), i, -1) if word[i:j] in (within if i else begin)), None)
            if end is None:
                return 0
            i, n = end, n + 1
        return n

    for _ in range(3000):
        begin, within, word = pieces(), pieces(), "".join(draw.choices("abc", k=draw.randint(1, 9)))
        assert word_pieces.LongestMatchCounter(begin, within).count(word) == greedy(word, begin, within)


def test_words_start_with_a_continuation_only_where_no_beginning_fits():
    begin, within = ["t", "th"], ["the", "e", "h", "xy", "x"]
    counter = word_pieces.LongestMatchCounter(word_pieces.word_starts(begin, within), within)
    assert [counter.count(word) for word in ("the", "t", "xye", "hthe", "they")] == [2, 1, 2, 2, 0]


def test_word_piece_counts_of_odd_texts(spark):
    rows = {r["doc_id"]: r for r in word_pieces.piece_counts(frame(spark, ODD)).collect()}
    assert [rows[i]["n_words"] for i in range(4)] == [0, 0, 0, 1] and rows[6]["n_words"] == 15_000


def test_text_statistics_equal_a_plain_count():
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choices(["a ", "b ", "c# ", "\n", "d|", " "], k=draw.randint(0, 80)))
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert quality.text_statistics(text) == expected


def test_model_probabilities_sum_to_one(spark):
    grams, _ = quality._grams(["the cat sat on the mat and the dog sat on the cat " * 3, "another line of text"])
    keys, counts = np.unique(grams, return_counts=True)
    letters = np.unique(grams & ((1 << quality.CHAR_BITS) - 1))
    # A text's very first character follows padding only, which keeps no part for unseen letters.
    histories = sorted({int(g) >> quality.CHAR_BITS for g in grams[:40]} - {0} | {123456789})
    every = {((h << quality.CHAR_BITS) | int(c)) & ((1 << quality.CHAR_BITS * quality.ORDER) - 1): h for h in histories for c in letters}
    seen = dict(zip(keys.tolist(), counts.tolist()))
    rows = [(None, gram, seen.get(gram, 0)) for gram in {*seen, *every}]
    model = quality.gram_probabilities(spark.createDataFrame(rows, "lang string, gram long, n long"))
    log_p = {r["gram"]: r["log_p"] for r in model.collect()}
    assert len(log_p) == len(rows)
    for history in histories:
        # One more part is kept for all letters never seen.
        assert np.exp([log_p[gram] for gram, h in every.items() if h == history]).sum() == pytest.approx(1, abs=0.06)


def test_rare_ngrams_and_small_languages_keep_their_scores(spark, monkeypatch):
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(30)]
    documents = frame(spark, texts).unionByName(frame(spark, ["ein kleiner text in einer seltenen sprache " * 2], "de"))

    def scores():
        return sorted((r["lang"] or "", r["_row"]["text"], r["log_perplexity"]) for r in quality.text_scores(documents, ["text"]).collect())

    whole = scores()
    monkeypatch.setattr(quality, "FREQUENT_GRAMS", 50)
    small = scores()
    assert [r[:2] for r in small] == [r[:2] for r in whole] and all(r[2] > 0 for r in whole)
    assert [r[2] for r in small] == pytest.approx([r[2] for r in whole], rel=1e-5)


def test_quality_keeps_clean_texts_and_rejects_junk(spark):
    draw = random.Random(4)
    vocabulary = ["river", "stone", "morning", "walked", "under", "bright", "the", "a", "of", "and", "house", "garden", "quiet", "people"]
    clean = [" ".join(draw.choices(vocabulary, k=200)) for _ in range(80)]
    junk = ["".join(draw.choices("qxzjkvw ", k=1500)), "again " * 100, "short text"]
    rows = {r["doc_id"]: r for r in quality.quality_verdicts(frame(spark, clean + junk + ODD).drop("kept", "n_words")).collect()}
    assert sum(rows[i]["kept"] for i in range(80)) >= 79
    assert not any(rows[80 + i]["kept"] for i in range(3))
    assert rows[82]["base_failed"] and not rows[80]["base_failed"]
    kept = quality.keep_good(frame(spark, clean + junk))
    assert kept.columns == frame(spark, []).columns and kept.count() >= 79


def test_notices_are_found_with_edits():
    finder = license_notices.NoticeFinder()
    text = "Intro.\nReleased  under the MIT Licence and more"
    (found,) = finder.find(text)
    assert found.label == "mit" and found.edits > 0 and text[found.start : found.end].lower().startswith("released")
    draw = random.Random(5)
    for _ in range(300):
        notice, label = draw.choice(list(license_notices.NOTICES.items()))
        edited = list(notice)
        for _ in range(draw.randint(0, min(license_notices.MOST_EDITS, len(notice) // license_notices.CHARS_PER_EDIT))):
            edited[draw.randrange(len(edited))] = draw.choice("xyz")
        plain = "zz " + "".join(edited) + " zz"
        best = regex.search(rf"(?b)(?:{regex.escape(notice)}){{e<={len(notice) // license_notices.CHARS_PER_EDIT}}}", plain)
        assert best and finder.find(plain)
    assert not finder.find("nothing of that kind " * 100)


def test_exact_phrases_by_word_number(spark):
    texts = ["Under the MIT, license. x under-the mit license", "miunder the mit license", "cc by-nc 4", None]
    rows = {r["doc_id"]: r for r in license_notices.scan_notices(frame(spark, texts)).collect()}
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["base_labels"]) == (2, 0, 5, "mit")
    assert rows[1]["n_base"] == 0 and rows[2]["base_labels"] == "cc-by-nc" and rows[3]["n_words"] == 0


def test_clauses_are_weighed_by_context():
    scorer = toxicity.ClauseScorer()
    plain, aimed = scorer.score("an idiot passed"), scorer.score("you idiot")
    assert aimed > plain > scorer.score("he is not an idiot") > 0
    assert plain > scorer.score("the paper called it trash")
    assert scorer.score("i will kill you") > toxicity.THRESHOLD and scorer.score("i kill time") == 0
    assert scorer.score("") == 0 and scorer.score("midiot") == 0


def test_single_insults_decide_nothing_and_passages_do():
    scorer = toxicity.ClauseScorer(["zorbl"])
    filler = "the river runs under the old bridge. " * 60
    clean = [
        "he is not an idiot", "the paper called it trash", "they said he is a clown", "take out the trash", "a flame retardant coat", "i will not kill you",
        "a zorblak", "he is not a zorblak", filler.join(["the clown came. "] * 5),
    ]
    toxic = ["you idiot", "i will kill you", "what trash. a pathetic clown", "you zorblak", filler + "what trash. a pathetic clown. " + filler]
    assert [text for text in clean if scorer.score(text) >= toxicity.THRESHOLD] == []
    assert [text for text in toxic if scorer.score(text) < toxicity.THRESHOLD] == []


def test_clean_text_around_a_passage_does_not_hide_it():
    scorer = toxicity.ClauseScorer(["zorbl"])
    filler = "the river runs under the old bridge. " * 100
    passage = "a zorblak and a zorblum. "
    assert scorer.score(filler + passage + filler) == scorer.score(passage) >= toxicity.THRESHOLD
    assert scorer.score("a zorblak. " + filler + "a zorblak. ") < toxicity.THRESHOLD


def test_scores_equal_a_plain_reading_of_the_rules():
    """Every word looks back at the words before it in its clause."""
    reach, own = toxicity.REACH, {"insult": 0.3, "aimed": 1.2}
    kinds = {"zorblak": "insult", "idiots": "insult", "kill": "threat", "you": "target", "not": "negation", "said": "report", "river": "other"}

    def plain(text):
        found, start = [], 0
        for clause in text.split("."):
            said = [kinds[word] for word in clause.split()]
            for i, kind in enumerate(said):
                threats = [j for j in range(max(0, i - reach), i) if said[j] == "threat"]
                if kind == "target" and threats and not {"aimed"} & {*said[threats[-1] : i]}:
                    said[i] = "aimed"
            for i, (word, kind) in enumerate(zip(re.finditer(r"\w+", clause), said)):
                before = said[max(0, i - reach) : i]
                weight = own.get(kind, 0) * (1.5 if kind == "insult" and "target" in before else 1)
                weight *= (0.4 if kind == "insult" else 0.25) if "negation" in before else 1
                weight *= (0.5 if kind == "insult" else 0.25) if "report" in before else 1
                found.append((start + word.start(), weight))
            start += len(clause) + 1
        return 1 - math.exp(-max((sum(w for at, w in found if last - toxicity.PASSAGE < at <= last) for last, _ in found), default=0))

    draw, scorer = random.Random(12), toxicity.ClauseScorer(["zorbl"])
    for _ in range(500):
        words = draw.choices([*kinds], [1, 1, 2, 2, 1, 1, draw.choice([3, 60])], k=draw.randint(0, 400))
        text = "".join(word + draw.choice([" ", " ", " ", " ", ". "]) for word in words)
        assert scorer.score(text) == pytest.approx(plain(text))


def test_stems_are_learned_from_labels_that_are_not_held_out(spark):
    draw = random.Random(6)
    words = ["river", "stone", "walked", "under", "house", "garden"]
    texts = [" ".join(draw.choices(words, k=60)) + ("".join(" zorbl" + draw.choice(["ak", "um", "i"]) for _ in range(2)) if i % 5 == 0 else "") for i in range(400)]
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(documents, labels).where("doc_id is not null").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in rows)
    assert 40 < sum(r["held_out"] for r in rows) < 160
    assert toxicity.drop_toxic(documents, labels).columns == documents.columns
    assert toxicity.toxicity_scores(documents.limit(0), labels.limit(0)).count() == 0


PAGE = """<html><head><title>t</title><script>var x="</p>";</script></head><body><nav><ul><li>Home</li></ul></nav>
<div class="ad">Buy now</div><article><h1>Title &amp; more</h1><p><b>First<br>line <p>Second   line</p><aside>See also</aside>
<div class="comments"><p>Nice!</p></div><form>Name <input></form></article><footer>&copy; me</footer></body></html>"""


def test_articles_lose_their_surroundings(spark):
    notice = "this site uses a number of small files to remember what you like and to count its many visitors every day"
    free = [f"<body><div>{notice}</div><p>story number {i} is about {w}</p></body>" for i, w in enumerate(["owls", "bees", "cats"])]
    pages = [(0, "http://a.example/1", PAGE), (1, None, None), (2, "http://a.example/2", ""), *((3 + i, f"http://b.example/{i}", h) for i, h in enumerate(free))]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    rows = {r["page_id"]: r for r in page_text.main_text(df).collect()}
    assert rows[0]["text"] == "Title & more\n\nFirst line\n\nSecond line" and rows[0]["n_chars"] == len(rows[0]["text"])
    assert rows[1]["text"] == rows[2]["text"] == ""
    assert [rows[3 + i]["text"] for i in range(3)] == [f"story number {i} is about {w}" for i, w in enumerate(["owls", "bees", "cats"])]


def test_cards_and_comments_are_not_the_main_text(spark):
    story = "<div>the owls of the old mill came back in spring and raised three young under its roof</div>"
    notice = "<div>" + "this site uses a number of small files to remember what you like and to count its visitors every day " * 2 + "</div>"
    pages = [
        story + "<article>Bees at work</article><article>Cats asleep</article>",
        story + "<section class='comments'><article>" + "what a lovely story this is " * 9 + "</article></section>",
        notice + "<article>a short report on frogs</article>",
        notice + "<article>a short report on toads</article>",
        "<div class='has-sidebar'><article>the whole page lies in a named frame</article></div>",
    ]
    df = spark.createDataFrame([(i, f"http://{'c' if i in (2, 3) else i}.example/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.main_text(df).collect()}
    assert texts[0] == texts[1] == story[5:-6]
    assert [texts[i] for i in (2, 3, 4)] == ["a short report on frogs", "a short report on toads", "the whole page lies in a named frame"]


def test_articles_lose_what_their_host_puts_into_each(spark):
    # Made-up pages: the invitation stands unmarked inside every article of a host.
    invitation = "<div>join our readers today and get the best stories of the week by post each friday morning at no cost</div>"
    stories = [" ".join(f"{w}{n}" for n in range(30)) for w in ("owl", "bat", "bee", "mouse")]
    copied = "a story that two pages of the host tell in the very same words, with all that belongs to it and nothing left out"
    pages = [("a", f"<article><p>{story}</p>{invitation}</article>") for story in stories]
    pages += [("b", f"<article><p>{copied}</p></article><p>page {i}</p>") for i in range(4)]
    pages += [("c", f"<article><p>{copied}</p><p>version {i}</p></article>") for i in range(4)]
    df = spark.createDataFrame([(i, f"http://{host}.example/{i}", html) for i, (host, html) in enumerate(pages)], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.main_text(df).collect()}
    assert [texts[i] for i in range(12)] == [*stories, *[copied] * 4, *(f"{copied}\n\nversion {i}" for i in range(4))]


def test_repeated_runs_equal_a_plain_count():
    draw = random.Random(7)
    streams = [(page, draw.choices("ab", k=draw.randint(1, 40))) for page in range(6) for _ in range(2)]
    found = dict(zip(*(x.tolist() for x in page_text.repeated_runs(streams))))
    plain: dict[int, set[int]] = {}
    for page, words in streams:
        for run in page_text._windows(words).tolist():
            plain.setdefault(run, set()).add(page)
    assert found == {run: len(pages) for run, pages in plain.items()}



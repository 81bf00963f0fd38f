"""Corpus jobs over a snapshot folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import byte_pairs, license_notices, marked_words, mixing, page_text, quality, shingle_join, source_divergence, toxicity, vector_groups, word_pieces
from tillbook.llm.common import read_corpus_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, perplexity and the keep-or-reject verdict of every document."""
    return quality.quality_verdicts(read_corpus_table(spark, folder, "documents"))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return word_pieces.piece_counts(read_corpus_table(spark, folder, "documents"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return byte_pairs.encoded_digests(read_corpus_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text", "source")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.with_copies(documents).select("doc_id", "size", "source_size", "target", taken)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_notices.scan_notices(read_corpus_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned in part from ``labels``."""
    return toxicity.toxicity_scores(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word shingles agree by 90 percent or more."""
    return shingle_join.similar_groups(read_corpus_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with each vector's number of links."""
    return vector_groups.vector_groups(read_corpus_table(spark, folder, "embeddings"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(read_corpus_table(spark, folder, "pages"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source differ from the other sources of its language."""
    return source_divergence.divergence(read_corpus_table(spark, folder, "documents"))


SOURCE_DIFFERENCES_SQL = """
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
t AS (SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 10),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL),
n AS (SELECT lang, source, term, count(*) AS n FROM t JOIN kept USING (lang, term) GROUP BY ALL),
g AS (SELECT lang, source, coalesce(v, 0) AS v, coalesce((SELECT sum(n) FROM n WHERE n.lang = d.lang AND n.source = d.source), 0)::HUGEINT AS total
      FROM (SELECT DISTINCT lang, source FROM d) d LEFT JOIN sizes USING (lang)),
p AS (SELECT g.lang, g.source, kept.term, coalesce(n, 0) AS n, 1 + (1000000000::HUGEINT * (coalesce(n, 0) + 2)) // (total + 2 * v) AS p
      FROM g JOIN kept ON kept.lang = g.lang LEFT JOIN n ON n.lang = g.lang AND n.source = g.source AND n.term = kept.term),
q AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 2)) // (sum(sum(n)) OVER (PARTITION BY lang) + 2 * count(*) OVER (PARTITION BY lang)) AS q
      FROM p GROUP BY lang, term),
apart AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
          FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
          FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INTEGER AS rank FROM pairs
UNION ALL
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INTEGER AS rank FROM terms) WHERE rank <= 10
"""


def marked_word_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    return marked_words.encoded_digests(read_corpus_table(spark, folder, "documents"))

"""From raw documents to training tokens, in five stages.

``STAGES`` lists name and function of each stage; a function takes the session,
the documents that the stage before kept, and the snapshot folder.  All but the
last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import byte_pairs, mixing, quality, shingle_join, toxicity
from tillbook.llm.common import read_corpus_table
from tillbook.session import pin, ship_library


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar doesn't call toxic."""
    return toxicity.drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and their language's perplexity band."""
    ship_library(spark)
    return quality.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 percent or more."""
    ship_library(spark)
    return shingle_join.one_of_each_group(docs, words=5, similarity=0.8)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target asks for: never, once or twice."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text."""
    ship_library(spark)
    return byte_pairs.encoded_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_junk),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources", mixed_sources),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir), "corpus")
    return docs

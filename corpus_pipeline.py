"""From raw documents to token ids: filter, remove copies, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept, and returns documents with their columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsentry.llm import bpe, decontamination, quality_classifier, quality_rules, simhash
from gridsentry.llm.storage import read_table, stored


def good_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, scores as good."""
    return quality_classifier.keep_good(docs, read_table(spark, sf_dir, "labels"))


def good_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat themselves and look like their language."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with digests of the ids and of the text decoded from them."""
    return bpe.round_trip_digests(docs, "ids")


STAGES = [
    ("quality classifier", good_by_classifier),
    ("quality rules", good_by_rules),
    ("near copies", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

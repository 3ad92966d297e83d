"""From raw documents to tokenized training text, in five stages.

Each stage takes (spark, docs, data folder) and returns the documents that it
keeps, with all of their columns; the last returns token counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, decontamination, quality_classifier, quality_rules, simhash
from tillroll.llm.corpus import read_corpus, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the classifier trained on ``labels`` holds for good."""
    return quality_classifier.keep_good(docs, read_corpus(spark, data_dir, "labels"))


def drop_outliers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what passes the quality rules of its language and source."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what holds no question of ``benchmark``."""
    return decontamination.drop_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text, and decode it again to prove the ids."""
    return bpe.encode_and_decode(docs, bpe.read_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_outliers),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

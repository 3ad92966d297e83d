"""Language and quality classifiers: same results however the rows are stored, odd rows, rare languages."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_id, quality_classifier


@pytest.fixture(scope="module")
def corpus(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")


def test_language_does_not_depend_on_the_partitioning(corpus):
    docs = corpus[0].select("doc_id", "text", "lang")
    scores = [
        {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(docs, training).collect()}
        for training in (docs, docs.repartition(7, F.rand(3)))
    ]
    assert scores[0] == scores[1]


def test_language_with_few_short_texts_is_learned(spark, corpus):
    # Made up for the test: a language of its own script with texts of one word.
    docs = corpus[0].select("doc_id", "text", "lang")
    rare = [(None, t, "el") for t in ("ναι", "καλημέρα", "όχι")]
    odd = [(1, "καλημέρα ναι", None), (2, None, None), (3, "", None), (4, "12 + 3", None), (4, "12 + 3", None)]
    schema = "doc_id long, text string, lang string"
    found = language_id.identify_languages(spark.createDataFrame(odd, schema), docs.unionByName(spark.createDataFrame(rare, schema)))
    rows = sorted((r["doc_id"], r["lang_pred"]) for r in found.collect())
    assert rows == [(1, "el"), (2, "und"), (3, "und"), (4, "und"), (4, "und")]
    assert language_id.identify_languages(docs.limit(0), docs.limit(0)).count() == 0


def test_quality_does_not_depend_on_the_partitioning(corpus):
    docs, labels = corpus
    scores = []
    for stored, marks in ((docs, labels), (docs.repartition(7, F.rand(3)), labels.repartition(5, F.rand(4)))):
        scored = stored.select("doc_id", quality_classifier.quality_score(stored, marks).alias("p"))
        scores.append({r["doc_id"]: r["p"] for r in scored.collect()})
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    assert quality_classifier.keep_good(docs.limit(0), labels).count() == 0

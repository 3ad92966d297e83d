"""Quality classifier by co-training: a text view and a metadata view teach each other.

One logistic classifier sees only what is in the text (shares of characters,
repetition), the other only the document's metadata (language, source, stated
length).  Both start from labelled documents.  In each round, each labels the
unlabelled documents that it is confident about for the other one, and both are
trained again.  Labelled documents kept aside then calibrate the two views into
one probability, with which every document is scored.

Training uses a bounded sample of labelled and unlabelled documents, chosen by
a hash of their ids.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus

METADATA = ["lang", "source", "n_chars"]
SOURCE_SLOTS, LANGUAGE_SLOTS = 64, 16
#: How sure a view must be of a document to label it for the other view.
CONFIDENT = 0.97


def text_view(texts: list[bytes]) -> np.ndarray:
    """A row of numbers for each text: square roots of byte shares, then repetition and length of words."""
    out = np.zeros((len(texts), 132), np.float32)
    for row, text in zip(out, texts):
        if not text:
            continue
        seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        row[:128], row[128] = seen[:128], seen[128:].sum()
        row[:129] = np.sqrt(row[:129] / len(text))
        words = text.split()
        if words:
            row[129] = sum(map(operator.eq, words, words[1:])) / len(words)
            row[130] = len(set(words)) / len(words)
            row[131] = np.log1p(len(words)) / 10
    return out


def metadata_view(languages: list, sources: list, lengths: list) -> np.ndarray:
    """Language and source as hashed indicators, and the stated length; zeros where NULL."""
    out = np.zeros((len(sources), SOURCE_SLOTS + LANGUAGE_SLOTS + 2), np.float32)
    for row, language, source, length in zip(out, languages, sources, lengths):
        if source is not None:
            row[zlib.crc32(str(source).encode()) % SOURCE_SLOTS] = 1
        if language is not None:
            row[SOURCE_SLOTS + zlib.crc32(str(language).encode()) % LANGUAGE_SLOTS] = 1
        if length is not None and length >= 0:
            row[-2] = np.log1p(length) / 10
            row[-1] = row[-2] ** 2
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the intercept last (Newton's method)."""
    x = np.c_[x, np.ones(len(x))].astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -15, 15)


@dataclass
class CoTrained:
    views: list[np.ndarray]
    combined: np.ndarray

    @classmethod
    def train(cls, labelled: list[np.ndarray], y: np.ndarray, unlabelled: list[np.ndarray], rounds: int = 4) -> CoTrained:
        """``labelled`` and ``unlabelled`` hold one matrix for each view; every fourth label calibrates."""
        aside = np.arange(len(y)) % 4 == 3
        x = [v[~aside] for v in labelled]
        target = [y[~aside]] * 2
        free = np.ones(len(unlabelled[0]), bool)
        views = [fit_logistic(a, t) for a, t in zip(x, target)]
        for _ in range(rounds):
            taken = np.zeros_like(free)
            for teacher, pupil in ((0, 1), (1, 0)):
                p = _sigmoid(_logit(unlabelled[teacher], views[teacher]))
                sure = free & ((p >= CONFIDENT) | (p <= 1 - CONFIDENT))
                # The surest quarter of them in each round.
                at = np.flatnonzero(sure)
                at = at[np.argsort(-np.abs(p[at] - 0.5), kind="stable")[: -(-len(at) // 4)]]
                x[pupil] = np.concatenate([x[pupil], unlabelled[pupil][at]])
                target[pupil] = np.concatenate([target[pupil], (p[at] > 0.5).astype(float)])
                taken[at] = True
            if not taken.any():
                break
            free &= ~taken
            views = [fit_logistic(a, t) for a, t in zip(x, target)]
        logits = np.stack([_logit(v[aside], w) for v, w in zip(labelled, views)], axis=1)
        return cls(views, fit_logistic(logits / 5, y[aside], ridge=0.1))

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability that a document is good."""
        return _sigmoid(_logit(np.stack([_logit(v, w) for v, w in zip(views, self.views)], axis=1) / 5, self.combined))


def training_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Both views of at most about ``most`` labelled and as many other documents; NaN where there is no label.

    The choice and the order depend on the rows alone, not on how they are stored.
    """
    of_doc = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("good"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    chosen = of_doc.where(chance < most / max(1, of_doc.count())).orderBy(chance, "doc_id").limit(2 * most)
    rows = docs.select("doc_id", "text", *METADATA).join(F.broadcast(chosen), "doc_id", "left")
    other = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1e6 < most / max(1, docs.count())

    @F.arrow_udf("array<float>")
    def view(texts: pa.Array) -> pa.Array:
        return pa.array([*text_view(texts.cast(pa.binary()).to_pylist())], pa.list_(pa.float32()))

    place = F.xxhash64("doc_id", "text", *METADATA).alias("place")
    found = rows.where(F.col("good").isNotNull() | other).select(place, "good", view("text").alias("view"), *METADATA).toArrow().sort_by("place")
    text = np.array(found["view"].to_pylist(), np.float32).reshape(-1, 132)
    good = found["good"].to_numpy().astype(float)
    return [text, metadata_view(*[found[c].to_pylist() for c in METADATA])], good


def quality_score(docs: DataFrame, labels: DataFrame, most: int = 8000) -> Column:
    """Probability that a document is good, as a column over ``docs``.

    ``docs`` has doc_id, text, lang, source and n_chars, any of them NULL; other
    columns are ignored.  ``labels`` has doc_id and quality (1 good, 0 bad;
    repeated labels are averaged).  Equal rows get equal scores.  Without labels
    of both kinds there is nothing to learn, and every score is 1.

    ``most``: bound on the labelled and on the unlabelled documents to learn from.
    """
    views, good = training_sample(docs, labels, most)
    known = ~np.isnan(good)
    y = (good[known] >= 0.5).astype(float)
    model = None
    if 0 < y.sum() < len(y) and len(y) >= 8:
        order = np.argsort(-y, kind="stable")  # both kinds are spread evenly over training and calibration
        model = CoTrained.train([v[known][order] for v in views], y[order], [v[~known] for v in views])

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for text, *metadata in batches:
            if model is None:
                yield pa.array(np.ones(len(text)))
                continue
            rows = [text_view(text.cast(pa.binary()).to_pylist()), metadata_view(*[m.to_pylist() for m in metadata])]
            yield pa.array(model.score(rows))

    return score("text", *METADATA)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are good with at least this probability, with all of their columns."""
    return docs.where(quality_score(docs, labels) >= threshold)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents`` by what ``labels`` says about some of them."""
    docs = read_corpus(spark, data_dir, "documents")
    score = quality_score(docs, read_corpus(spark, data_dir, "labels"))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)

"""Language identification by a convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes.  Every byte has a short
vector; filters two, three and four bytes wide slide over each window, the
strongest response of each filter is kept (max pooling) and a softmax layer
turns the responses into a probability for each language.  A text's languages
are the windows' log probabilities added up, so all of it counts.

The network is trained in numpy on the driver, on a bounded sample of windows
of labelled texts.  For prediction the byte vectors and filters are multiplied
out into tables of byte pairs, so a filter costs one or two look-ups a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import id_bucket, read_corpus

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
HAS_LETTER = "coalesce(text rlike '\\\\p{L}', false)"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of WINDOW bytes, filled up with zeros, and how many rows each has."""
    rows = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), rows


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


@dataclass
class ByteConvNet:
    languages: list[str]
    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls, rows: np.ndarray, labels: list[str], vector: int = 8, filters: int = 16, epochs: int = 8, batch: int = 64, rate: float = 0.004
    ) -> ByteConvNet:
        """Fit by Adam on windows (rows of bytes) with their languages."""
        rng = np.random.default_rng(0)
        languages = sorted(set(labels))
        target = np.searchsorted(languages, labels)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        net = cls(
            languages,
            normal(256, vector, scale=0.5),
            {w: normal(w * vector, filters, scale=(w * vector) ** -0.5) for w in WIDTHS},
            normal(len(WIDTHS) * filters, len(languages), scale=0.1),
            np.zeros(len(languages), np.float32),
        )
        params = [net.vectors, *net.filters.values(), net.weights, net.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for k in range(0, len(rows), batch):
                at = order[k : k + batch]
                step += 1
                for p, g, (m, v) in zip(params, net._gradients(rows[at], target[at]), moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        return net

    def _gradients(self, rows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        n, size = len(rows), self.vectors.shape[1]
        seen = self.vectors[rows]
        pooled, where, patches = [], [], []
        for w, f in self.filters.items():
            view = np.lib.stride_tricks.sliding_window_view(seen, w, axis=1).transpose(0, 1, 3, 2).reshape(n, -1, w * size)
            response = view @ f
            best = response.argmax(axis=1)
            pooled.append(np.take_along_axis(response, best[:, None], axis=1)[:, 0])
            where.append(best)
            patches.append(view[np.arange(n)[:, None], best])
        hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = np.exp(_log_softmax(hidden @ self.weights + self.bias))
        error[np.arange(n), target] -= 1
        error /= n
        back = (error @ self.weights.T) * (hidden > 0)
        vectors, filters = np.zeros_like(self.vectors), []
        for (w, f), best, patch, g in zip(self.filters.items(), where, patches, np.split(back, len(WIDTHS), axis=1)):
            filters.append(np.einsum("nfd,nf->df", patch, g))
            spread = (g[:, :, None] * f.T[None]).reshape(n, -1, w, size)
            hit = rows[np.arange(n)[:, None, None], best[:, :, None] + np.arange(w)]
            np.add.at(vectors, hit, spread)
        return [vectors, *filters, hidden.T @ error, error.sum(axis=0)]

    def tables(self) -> dict[int, list[np.ndarray]]:
        """For each width the filters' responses to a first and second pair of bytes (or one byte)."""
        size = self.vectors.shape[1]
        out = {}
        for w, f in self.filters.items():
            single = [self.vectors @ f[k * size : (k + 1) * size] for k in range(w)]
            pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
            out[w] = [pair(*single[:2])] + ([pair(*single[2:])] if w == 4 else single[2:])
        return out

    def log_probabilities(self, rows: np.ndarray, tables: dict[int, list[np.ndarray]], block: int = 512) -> np.ndarray:
        """Of each language (column) for each window."""
        out = np.empty((len(rows), len(self.languages)), np.float32)
        for k in range(0, len(rows), block):
            part = rows[k : k + block].astype(np.int32)
            pairs = (part[:, :-1] << 8) | part[:, 1:]
            pooled = []
            for w, (first, *second) in tables.items():
                response = first[pairs[:, : WINDOW - w + 1]]
                if second:
                    response += second[0][pairs[:, 2:] if w == 4 else part[:, 2:]]
                pooled.append(response.max(axis=1))
            out[k : k + block] = _log_softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.bias)
        return out

    def predict(self, texts: list[bytes], tables: dict[int, list[np.ndarray]]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its probability, as a mean over windows."""
        rows, counts = windows(texts)
        each = self.log_probabilities(rows, tables)
        total = np.add.reduceat(each, np.cumsum(counts) - counts, axis=0)
        best = total.argmax(axis=1)
        sure = np.exp(_log_softmax(total / counts[:, None]))[np.arange(len(texts)), best]
        return [self.languages[i] for i in best], sure


def training_windows(docs: DataFrame, per_language: int = 1500) -> tuple[np.ndarray, list[str]]:
    """About ``per_language`` windows of each language, at places chosen by the text's hash.

    Every labelled text with a letter may be chosen, however short.  Languages
    with fewer windows have theirs repeated, so that all are learned alike.  The
    choice and the order depend on the texts alone, not on how they are stored.
    """
    known = docs.where("lang is not null").where(HAS_LETTER).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return np.zeros((0, WINDOW), np.uint8), []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1e6
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    place = F.xxhash64("text", F.lit("place")).alias("place")
    sample = known.where(chance < F.element_at(share, F.col("lang"))).select(place, "lang", F.substring("text", start, F.lit(WINDOW)).alias("part"))
    order = ["place", "lang", "part"]
    found = sample.orderBy(*order).limit(2 * per_language * len(sizes)).toArrow().sort_by([(c, "ascending") for c in order])
    rows = windows([p.encode()[:WINDOW] for p in found["part"].to_pylist()])[0]
    labels = np.array(found["lang"].to_pylist(), object)
    of_language = [np.flatnonzero(labels == lang) for lang in sorted(set(labels))]
    even = np.concatenate([np.resize(own, max(map(len, of_language))) for own in of_language])
    return rows[even], labels[even].tolist()


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` with lang_pred and score, predicted from the column text alone.

    ``training`` has text and lang; rows without either are ignored.  lang_pred
    is one of its languages, or ``und`` with score 0 where a text is NULL or has
    no letter, or where nothing could be learned.  Columns of these two names are
    replaced.  Repeated rows get the same result, an empty table gives none.
    """
    rows, labels = training_windows(training)
    net = ByteConvNet.train(rows, labels) if labels else None

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = net.tables() if net else {}
        for texts in batches:
            known = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
            names, scores = net.predict(known, tables) if net and known else ([UNKNOWN] * len(known), np.zeros(len(known)))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    has_letter = F.expr(HAS_LETTER)
    return docs.withColumn("_predicted", predict("text")).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("_predicted.lang_pred")).otherwise(UNKNOWN),
            "score": F.when(has_letter, F.col("_predicted.score")).otherwise(0.0),
        }
    ).drop("_predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every row of ``documents``; a third of the ids is held out of training."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out))
    return found.select("doc_id", "held_out", "lang_pred", "score")

"""Language-model scoring: prediction by partial matching (PPM) over bytes, and word frequencies.

The PPM model is a trie of byte contexts up to three bytes long, counted over
all training texts.  In a context seen before, each byte seen there has its
share of the count; the rest is the escape estimate (method C: as much as there
are different bytes), which hands over to the next shorter context, without the
bytes that the longer one has already offered (symbol exclusion).  Below the
empty context every byte is equally likely.

Training is over before scoring starts, so the probability of each byte in each
context of the trie is worked out once; scoring a text is then three look-ups a
byte.  All contexts up to two bytes long, and those of three bytes with at least
one part in ``MODEL_PARTS`` of all bytes, are sent to every task, which bounds
the model at any size of the corpus.  Bytes in rarer contexts get their
probabilities by a join.

Word counts have no such bound.  Words above one part in ``WORD_PARTS`` of all
tokens, at most that many, are sent to every task; all others are counted by a
join, in which no word can be a hot key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import id_bucket, in_slices, read_corpus, stored

ORDER = 3
MODEL_PARTS = 1 << 15
WORD_PARTS = 1 << 17
#: Byte after the last one of a text, which no UTF-8 text holds, and the word that ends a text.
END_BYTE, END_WORD = b"\xff", b"\n"
PAD = b"\n" * ORDER


def _stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts with their end bytes behind padding, and where each text's padding starts."""
    sizes = np.array([len(t) + ORDER + 1 for t in texts], np.int64)
    joined = b"".join(part for t in texts for part in (PAD, t, END_BYTE))
    return np.frombuffer(joined, np.uint8), np.cumsum(sizes) - sizes


def context_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (three bytes of context, next byte), packed into one number each, with their counts."""
    stream, starts = _stream(texts)
    wide = stream.astype(np.uint32)
    packed = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
    real = np.ones(len(packed), bool)
    for k in range(1, ORDER + 1):
        real[(starts[1:] - k)] = False  # windows that end in the next text's padding
    return np.unique(packed[real], return_counts=True)


def _level(packed: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of one length and how often each byte follows them."""
    own, at = np.unique(packed & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
    contexts, row = np.unique(own >> 8, return_inverse=True)
    table = np.zeros((len(contexts), 256))
    table[row, own & 255] = np.bincount(at, counts, len(own))
    return contexts, table


@dataclass
class ByteModel:
    """Log probabilities by state, and the state that each context of three bytes is in.

    Rare contexts, whose probabilities are not in the model, are all in ``rare_state``.
    """

    pair_row: np.ndarray
    state: np.ndarray
    log10: np.ndarray
    rare_state: int

    @classmethod
    def fit(
        cls, packed: np.ndarray, counts: np.ndarray, total: int, shorter: tuple[np.ndarray, np.ndarray] | None = None
    ) -> ByteModel:
        """Model of packed contexts with counts; ``total``: bytes in all training texts.

        ``shorter``: two bytes of context and the next one, packed, with their
        counts; summed from ``packed`` if missing.  With it, a rare context may
        have all of its count at one next byte.
        """
        packed = packed.astype(np.int64)
        levels = [_level(*(shorter or (packed, counts)), order) for order in range(ORDER)]
        known, at = np.unique(packed >> 8, return_inverse=True)
        common = np.bincount(at, counts, len(known)) * MODEL_PARTS >= total
        levels.append(_level(packed[common[at]], counts[common[at]], ORDER))
        if not len(levels[0][0]):
            levels[0] = (np.zeros(1, np.int64), np.zeros((1, 256)))

        first = np.concatenate([[0], np.cumsum([len(c) for c, _ in levels])])
        rare = known[~common]
        costless = np.zeros((min(len(rare), 1), 256), np.float32)
        log10 = np.concatenate([*[cls.log_shares(levels, order) for order in range(ORDER + 1)], costless])

        # Rows of the state table: one for each last byte, then one for each known pair of last bytes.
        one = np.zeros(256, np.int64)
        one[levels[1][0]] = first[1] + np.arange(len(levels[1][0]))
        pairs = levels[2][0]
        pair_row = np.tile(np.arange(256), 256)
        pair_row[pairs] = 256 + np.arange(len(pairs))
        state = np.concatenate([np.repeat(one[:, None], 256, axis=1), np.repeat((first[2] + np.arange(len(pairs)))[:, None], 256, axis=1)])
        triples = levels[3][0]
        state[pair_row[triples & 0xFFFF], triples >> 16] = first[3] + np.arange(len(triples))
        state[pair_row[rare & 0xFFFF], rare >> 16] = first[-1]
        return cls(pair_row.astype(np.int32), state.astype(np.int32).ravel(), log10.ravel(), int(first[-1]))

    @staticmethod
    def log_shares(levels: list[tuple[np.ndarray, np.ndarray]], order: int) -> np.ndarray:
        """log10 probability of every byte in every context of one order, by escapes with exclusion."""
        contexts = levels[order][0]
        find = lambda order, wanted: np.searchsorted(levels[order][0], wanted)
        out = np.zeros((len(contexts), 256), np.float32)
        for k in range(0, len(contexts), 4096):
            own = contexts[k : k + 4096]
            left = np.ones(len(own))
            seen = np.zeros((len(own), 256), bool)
            result = np.zeros((len(own), 256))
            for lower in range(order, -1, -1):
                table = levels[lower][1][find(lower, own & ((1 << 8 * lower) - 1))]
                table = np.where(seen, 0, table)
                kinds, n = (table > 0).sum(axis=1), table.sum(axis=1)
                whole = np.where(kinds > 0, n + kinds, 1)
                result += table * (left / whole)[:, None]
                left = np.where(kinds > 0, left * kinds / whole, left)
                seen |= table > 0
            rest = (~seen).sum(axis=1)
            result += np.where(seen, 0, (left / np.maximum(rest, 1))[:, None])
            out[k : k + 4096] = np.log10(result)
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text, its end included, without bytes in rare contexts."""
        return self.score_common(texts)[0]

    def score_common(self, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        """The scores, and for each text its distinct bytes in rare contexts: packed, with their number above."""
        stream, starts = _stream(texts)
        costs = np.zeros(len(stream))
        places = [np.zeros(0, np.int64)]
        for k in range(ORDER, len(stream), 1 << 18):
            part = stream[k - ORDER : k + (1 << 18)].astype(np.int32)
            row = self.pair_row[(part[1:-2] << 8) | part[2:-1]]
            state = self.state[(row << 8) | part[:-3]]
            costs[k : k + (1 << 18)] = self.log10[(state << 8) | part[3:]]
            places.append(np.flatnonzero(state == self.rare_state) + k)
        for k in range(ORDER):
            costs[starts + k] = 0
        at = np.concatenate(places)
        text = np.searchsorted(starts, at, side="right") - 1
        inside = at - starts[text] >= ORDER if len(at) else at > 0
        at, text = at[inside], text[inside]
        packed = sum(stream[at - k].astype(np.int64) << 8 * k for k in range(ORDER + 1))
        found, times = np.unique((text << 32) | packed, return_counts=True)
        ends = np.searchsorted(found >> 32, np.arange(len(texts) + 1)).astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(ends), pa.array((found & 0xFFFFFFFF) | (times << 32)))
        return np.add.reduceat(costs, starts) if len(starts) else costs, rare


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def corpus_counts(training: DataFrame) -> DataFrame:
    """How often each word, and each byte in its context, stands in the texts of ``training``.

    Rows have either ``word`` (lower-cased A-Z, or the end of a text) or
    ``context`` (three bytes and the next one, packed), and ``n``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 0):
            texts = _texts(batch.column(0))
            words = Counter(b"\n".join(texts).lower().split())
            words[END_WORD] = len(texts)
            packed, n = context_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*words, *[None] * len(packed)], pa.binary()),
                    pa.array(np.concatenate([np.full(len(words), -1), packed.astype(np.int64)])),
                    pa.array(np.concatenate([np.fromiter(words.values(), np.int64, len(words)), n])),
                ],
                names=["word", "context", "n"],
            )

    counted = training.select("text").mapInArrow(count, "word binary, context long, n long")
    return counted.groupBy("word", "context").agg(F.sum("n").alias("n"))


def rare_shares(rare: DataFrame, shorter: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """log10 probability of every byte after each context of ``rare`` (context, nexts, counts)."""
    shared = rare.sparkSession.sparkContext.broadcast(shorter)

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = None
        for batch in batches:
            levels = levels or [_level(*shared.value, order) for order in range(ORDER)]
            for k in range(0, batch.num_rows, 4096):
                part = batch.slice(k, 4096)
                own = np.repeat(part.column(0).to_numpy(), part.column(1).value_lengths().to_numpy())
                packed = (own << 8) | part.column(1).flatten().to_numpy()
                level = _level(packed, part.column(2).flatten().to_numpy(), ORDER)
                shares = ByteModel.log_shares([*levels, level], ORDER)
                ends = pa.array(np.arange(0, shares.size + 1, 256, dtype=np.int32))
                columns = [pa.array(level[0]), pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, names=["context", "shares"])

    return rare.select("context", "nexts", "counts").mapInArrow(work_out, "context long, shares array<float>")


def score_texts(docs: DataFrame, trained: str = "trained") -> DataFrame:
    """Score every document by models of those whose column ``trained`` is true.

    ``docs`` has doc_id, text and ``trained``; other columns are ignored.
    Returns doc_id, the ``trained`` column, n_tokens (words and one end),
    n_known (tokens that training texts hold), train_tokens, base_score (sum of
    log10 of each token's smoothed share of the training tokens) and score (the
    byte model's log10 probability of the text).  A NULL text counts as empty,
    repeated rows count and are scored each on their own, and without training
    texts every byte is equally likely.
    """
    spark = docs.sparkSession
    counts = stored(corpus_counts(docs.where(F.col(trained))), "corpus-counts")
    words, contexts = counts.where("context = -1"), counts.where("context >= 0")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_bytes = contexts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sums = contexts.groupBy(F.col("context").bitwiseAND(0xFFFFFF).alias("context")).agg(F.sum("n").alias("n")).toArrow()
    shorter = (sums["context"].to_numpy(), sums["n"].to_numpy())
    followed = stored(
        contexts.groupBy(F.shiftright("context", 8).alias("context")).agg(
            F.sum("n").alias("n"),
            F.collect_list(F.col("context").bitwiseAND(255)).alias("nexts"),
            F.collect_list("n").alias("counts"),
        ),
        "context-followers",
    )
    # At most MODEL_PARTS contexts come with all of their next bytes, the others with their count alone.
    is_rare = F.col("n") * MODEL_PARTS < n_bytes
    one = lambda column: F.array(column.cast("long"))
    known = followed.select(
        "context",
        F.when(is_rare, one(F.lit(0))).otherwise(F.col("nexts")).alias("nexts"),
        F.when(is_rare, one(F.col("n"))).otherwise(F.col("counts")).alias("counts"),
    ).select("context", F.explode(F.arrays_zip("nexts", "counts")).alias("x"))
    kept = known.select((F.shiftleft("context", 8) + F.col("x.nexts")).alias("context"), F.col("x.counts").alias("n")).toArrow()
    model = ByteModel.fit(kept["context"].to_numpy(), kept["n"].to_numpy(), n_bytes, shorter)
    is_common = F.col("n") * WORD_PARTS >= tokens
    common = words.where(is_common).select("word", "n").toArrow()
    logs = dict(zip(common["word"].to_pylist(), np.log10(common["n"].to_numpy() + 1.0).tolist()))
    shared = spark.sparkContext.broadcast((model, logs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, logs = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in in_slices(batches, 2):
            texts = _texts(batch.column(2))
            n_tokens, known, base, rare = [], [], [], []
            for text in texts:
                own = text.lower().split()
                own.append(END_WORD)
                found = [*map(logs.get, own)]
                missing = [w for w, x in zip(own, found) if x is None] if None in found else []
                n_tokens.append(len(own))
                known.append(len(own) - len(missing))
                base.append(math.fsum(x for x in found if x is not None) if missing else math.fsum(found))
                rare.append(missing)
            scores, rare_bytes = model.score_common(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(texts))),
                    *batch.columns[:2],
                    pa.array(n_tokens, pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(scores),
                    pa.array(rare, pa.list_(pa.binary())),
                    rare_bytes,
                ],
                names=["row", "doc_id", trained, "n_tokens", "common", "logs", "common_score", "rare", "rare_bytes"],
            )
            row += len(texts)

    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {trained} boolean, n_tokens long, common long, logs double, common_score double, rare array<binary>, rare_bytes array<long>"
    scored = stored(docs.select("doc_id", trained, "text").mapInArrow(score, schema), "scored-texts")
    rare_words = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words.where(~is_common).select("word", "n"), "word")
        .select("row", F.lit(1).alias("more"), F.log10(F.col("n") + 1).alias("more_logs"), F.lit(0.0).alias("more_score"))
    )
    x = F.col("x")
    rare_bytes = (
        scored.select("row", F.explode("rare_bytes").alias("x"))
        .select("row", F.shiftright(x.bitwiseAND(0xFFFFFFFF), 8).alias("context"), x.bitwiseAND(255).cast("int").alias("next"), F.shiftright(x, 32).alias("times"))
        .join(rare_shares(followed.where(is_rare), shorter), "context")
        .select("row", F.lit(0).alias("more"), F.lit(0.0).alias("more_logs"), (F.col("times") * F.get("shares", F.col("next"))).cast("double").alias("more_score"))
    )
    more = rare_words.union(rare_bytes).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more", "more_logs", "more_score")])
    none = F.lit(0)
    return scored.drop("rare", "rare_bytes").join(more, "row", "left").select(
        "doc_id",
        trained,
        "n_tokens",
        (F.col("common") + F.coalesce("more", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", none) - F.col("n_tokens") * math.log10(tokens + kinds + 1)).alias("base_score"),
        (F.col("common_score") + F.coalesce("more_score", none)).alias("score"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents``; a seventh of the ids is held out of training."""
    held_out = id_bucket(F.col("doc_id"), 7) == 2
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("trained"))
    return score_texts(docs).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

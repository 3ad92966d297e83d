"""Aligning the tokens of two vocabularies over the same texts.

Both token sequences of a text cover the same bytes.  Two tokens are linked
where their byte ranges overlap, and a text is cut into groups where tokens of
both end together.  All documents of a batch are merged in lockstep: one state
vector holds each document's place in both sequences, every step emits one
link for each document and moves on the token that ends first, or both at a
cut, and finished documents leave the vector.

Link counts over the corpus then show which token of the other vocabulary is
the usual partner of a token.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.bpe import read_tokenizer
from tillroll.llm.corpus import in_slices, read_corpus, stored
from tillroll.llm.distinct import DistinctPieces, Encoded, pieces_of
from tillroll.llm.token_files import PieceEncoder

#: A text longer than this many bytes takes several places in the state vector, one for each stretch.
STRETCH = 1024
#: Pairs sent to every task as one table; the others are looked up by a join.
COMMON_PAIRS = 1 << 20
#: Marks a piece whose tokens do not spell it.
UNSPELT = 0xFFFFFFFF
B_BITS = 20


class Links(NamedTuple):
    """Overlapping tokens in text order, and whether each token ends a group."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def merge_in_lockstep(sizes_a: np.ndarray, sizes_b: np.ndarray, text_sizes: np.ndarray, stretch: int = STRETCH) -> Links:
    """Links between the tokens of all texts, given the tokens' and texts' sizes in bytes.

    Tokens of text after text stand in one array for each vocabulary; both
    cover each text exactly.  Positions in the result point into these arrays.
    """
    ends_a, ends_b, text_ends = np.cumsum(sizes_a), np.cumsum(sizes_b), np.cumsum(text_sizes)
    last_a, last_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    # A link starts where either of its tokens starts, so a stretch begins at the first such place in it.
    parts = -(-text_sizes // stretch)
    first = np.cumsum(parts) - parts
    begin = np.repeat(text_ends - text_sizes, parts) + stretch * (np.arange(parts.sum()) - np.repeat(first, parts))
    stop = np.append(begin[1:], text_ends[-1:])
    starts_a, starts_b = ends_a - sizes_a, ends_b - sizes_b
    end = int(text_ends[-1]) if len(text_ends) else 0
    next_a = np.append(starts_a, end)[np.searchsorted(starts_a, begin)]
    next_b = np.append(starts_b, end)[np.searchsorted(starts_b, begin)]
    at = np.minimum(next_a, next_b)
    lane = np.flatnonzero(at < stop)
    stop = stop[lane]
    i, j = np.searchsorted(ends_a, at[lane], side="right"), np.searchsorted(ends_b, at[lane], side="right")
    found_a, found_b = [], []
    while len(i):
        found_a.append(i)
        found_b.append(j)
        end_a, end_b = ends_a[i], ends_b[j]
        move_a, move_b = end_a <= end_b, end_b <= end_a
        cut = move_a & move_b
        last_a[i[cut]] = True
        last_b[j[cut]] = True
        i, j = i + move_a, j + move_b
        going = np.minimum(end_a, end_b) < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    if not found_a:
        return Links(np.zeros(0, np.int64), np.zeros(0, np.int64), last_a, last_b)
    # i + j rises from link to link, so it is also each link's place in text order.
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    place = np.full(len(ends_a) + len(ends_b), -1, np.int64)
    place[a + b] = a
    taken = np.flatnonzero(place >= 0)
    return Links(place[taken], taken - place[taken], last_a, last_b)


class Vocabularies:
    """Two tokenizers, the bytes of their tokens, and the pieces met so far."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a = PieceEncoder(tokenizer, special_as_text=True)
        self.b = SentencePieceProcessor(model_proto=model)
        vocabulary = self.a.tokenizer.get_vocab()
        self.sizes_a = np.zeros(1 + max(vocabulary.values()), np.int64)
        self.sizes_a[list(vocabulary.values())] = list(map(len, vocabulary))
        size_b = self.b.get_piece_size()
        names = self.b.id_to_piece(list(range(size_b)))
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        # Each id as text with what may follow it: more of its group, or the group's end.
        ids_a, ids_b = range(len(self.sizes_a)), range(size_b)
        self.written = pa.array(
            [f"{i}," for i in ids_a] + [f"{i}|" for i in ids_a] + [f"{i}," for i in ids_b] + [f"{i};" for i in ids_b]
        )
        self.pieces = DistinctPieces(self.encode_a, self.encode_b)

    def encode_a(self, pieces: list[str]) -> Encoded:
        found = [self.a(" " + piece) for piece in pieces]
        return self.a.unpack(b"".join(found)), np.array(list(map(len, found))) // self.a.width

    def encode_b(self, pieces: list[str]) -> Encoded:
        found, spelling = self.b.encode(pieces, num_threads=1), self.bytes_b
        for k, (piece, ids) in enumerate(zip(pieces, found)):
            if b"".join([spelling[i] for i in ids]) != b" " + piece.encode():
                found[k] = [UNSPELT]
        return _flat(found)

    def write_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, links: Links) -> tuple[memoryview, np.ndarray]:
        """Groups of all texts as ``a1,a2|b1;``, and the place behind each token of A's group in that text."""
        group_a = np.cumsum(links.last_a) - links.last_a
        group_b = np.cumsum(links.last_b) - links.last_b
        upto_a, upto_b = np.flatnonzero(links.last_a) + 1, np.append(0, np.flatnonzero(links.last_b) + 1)
        tokens = np.empty(len(ids_a) + len(ids_b), np.int64)
        tokens[np.arange(len(ids_a)) + upto_b[group_a]] = ids_a + links.last_a * len(self.sizes_a)
        tokens[np.arange(len(ids_b)) + upto_a[group_b]] = 2 * len(self.sizes_a) + ids_b + links.last_b * len(self.sizes_b)
        text = self.written.take(pa.array(tokens))
        offsets = np.frombuffer(text.buffers()[1], np.int32)[: len(text) + 1]
        return memoryview(text.buffers()[2]), offsets[np.append(0, upto_a + upto_b[1:])]


def _flat(found: list[list[int]]) -> Encoded:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


@lru_cache(maxsize=1)
def _vocabularies(tokenizer: str, model: bytes) -> Vocabularies:
    """One pair of vocabularies for all tasks of a Python worker."""
    return Vocabularies(tokenizer, model)


def read_piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A piece model's bytes; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _align(texts: pa.Array, both: Vocabularies) -> dict[str, pa.Array]:
    """Figures of each text and its distinct linked pairs with their number."""
    texts = pc.fill_null(texts, "")
    pieces, counts = pieces_of(texts)
    rows = both.pieces.rows(pieces)
    (ids_a, n_a), (ids_b, n_b) = both.pieces.texts(rows, counts, 0), both.pieces.texts(rows, counts, 1)
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    unspelt = np.append(0, np.cumsum(ids_b == UNSPELT))[np.append(0, np.cumsum(n_b))]
    good = (size > 0) & (np.diff(unspelt) == 0)
    ids_a, ids_b = ids_a[np.repeat(good, n_a)].astype(np.int64), ids_b[np.repeat(good, n_b)].astype(np.int64)
    n_a, n_b = n_a * good, n_b * good
    links = merge_in_lockstep(both.sizes_a[ids_a], both.sizes_b[ids_b], (size + 1)[good])
    ends_a = np.append(0, np.cumsum(n_a))
    n_groups = np.diff(np.append(0, np.cumsum(links.last_a))[ends_a])
    written, ends = both.write_groups(ids_a, ids_b, links)
    bounds = ends[np.append(0, np.cumsum(n_groups))].tolist()
    digests = [hashlib.sha256(written[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds, bounds[1:])]
    n_links = np.diff(np.searchsorted(links.a, ends_a))
    pair = ids_a[links.a] << B_BITS | ids_b[links.b]
    text = np.repeat(np.arange(len(texts)), n_links)
    key = np.sort(text << 42 | pair)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.diff(np.append(first, len(key)))
    offsets = pa.array(np.searchsorted(key[first], np.arange(len(texts) + 1) << 42).astype(np.int32))
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(n_links),
        "groups_sha256": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(key[first] & ((1 << 42) - 1))),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
    }


def align_documents(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Token counts, groups and linked pairs of every document of ``docs`` (doc_id, text).

    ``pairs`` holds the distinct linked pairs (A's id times 2^20 plus B's id)
    and ``times`` how often each one is linked.  Both vocabularies encode a
    space and the text; strings of special tokens are ordinary text.  NULL and
    empty texts, and texts that B's tokens do not spell out exactly, have no
    tokens: zeros, no pairs and an empty digest.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _vocabularies(tokenizer, model)
        for batch in in_slices(batches, 1):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | _align(batch.column(1), both))

    columns = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, f"doc_id long, {columns}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, ``docs`` (documents that hold it linked) and whether it is a ``best`` one: no pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", B_BITS)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _common(counts: DataFrame, most: int) -> tuple[int, tuple[np.ndarray, ...]]:
    """A number of documents that at most ``most`` pairs reach, and those pairs with their counts."""
    sizes = counts.groupBy(F.length(F.bin("docs")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    held, least = 0, 1 << 62
    for size in sizes:
        held += size["count"]
        if held > most:
            break
        least = 1 << (size["bits"] - 1)
    table = counts.where(F.col("docs") >= least).toArrow().sort_by("pair")
    return least, tuple(table.column(c).to_numpy() for c in ("pair", "docs", "best"))


def score_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Adds to each row ``n_best`` and ``count_sum`` of its links, by the corpus-wide count of their pair.

    ``aligned`` is a written result of :func:`align_documents`.  Most links
    belong to the most common pairs, whose counts go to every task; links of
    all other pairs find theirs by a join.
    """
    counts = pair_counts(aligned)
    least, (pairs, docs, best) = _common(counts, common_pairs)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            flat, offsets = own.flatten().to_numpy(), own.offsets.to_numpy() - own.offsets[0].as_py()
            at = np.minimum(np.searchsorted(pairs, flat), max(len(pairs) - 1, 0))
            known = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
            sums = [np.where(known, times * values[at], 0) if len(pairs) else np.zeros(len(flat), np.int64) for values in (best, docs)]
            n_best, count_sum = (np.diff(np.append(0, np.cumsum(s))[offsets]) for s in sums)
            left = pa.array(np.append(0, np.cumsum(~known))[offsets].astype(np.int32))
            rest = [pa.ListArray.from_arrays(left, pa.array(v[~known])) for v in (flat, times)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ["row", *columns]), pa.array(n_best), pa.array(count_sum), *rest],
                names=["row", *columns, "n_best", "count_sum", "pairs", "times"],
            )

    types = {f.name: f.dataType.simpleString() for f in aligned.schema}
    schema = ", ".join(["row long", *(f"{c} {types[c]}" for c in columns), "n_best long, count_sum long, pairs array<long>, times array<int>"])
    scored = stored(aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema), "scored-links")
    rare = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.pairs", "p.times")
    found = rare.join(counts.where(F.col("docs") < least), F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("times") * F.col("docs")).alias("rare_sum"),
    )
    return scored.join(found, "row", "left").select(
        *columns[:-1],
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def align_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both vocabularies' tokens over every text of ``documents`` and score the links."""
    aligned = align_documents(read_corpus(spark, data_dir, "documents"), read_tokenizer(), read_piece_model())
    return score_links(stored(aligned, "aligned-tokens"))

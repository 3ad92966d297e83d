"""Token-ID files: canonical length-limited Huffman coding of token ids.

Layout of a token file folder:

* ``code``: one row for each token id in use with the length of its code word.
  The code words follow from the lengths (canonical order).
* ``blocks``: one row for each document in ascending doc_id order, spread over
  files in that order: ``place`` (rises with the order over all files), doc_id,
  n_tokens, ``bits`` (the code words, starting on a word boundary) and
  ``checkpoints``, the bit offset of every 1024th token.

Blocks are independent, and the stretches between checkpoints are too, so a
reader decodes thousands of them side by side with one table look-up a token.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.bpe import byte_characters, read_tokenizer
from tillroll.llm.corpus import in_slices, read_corpus, stored
from tillroll.llm.distinct import DistinctPieces, Encoded, pieces_of
from tillroll.workspace import run_dir

LONGEST = 18
STRETCH = 1024
END_ID = 0


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code word lengths up to ``longest`` for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order]
    row, leaves = single, [np.ones(n, bool)]
    for _ in range(longest - 1):
        even = len(row) // 2 * 2
        merged = np.concatenate([single, row[:even:2] + row[1:even:2]])
        by_weight = np.argsort(merged, kind="stable")
        row = merged[by_weight]
        leaves.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(leaves):
        used = int(leaf[:take].sum())
        lengths[order[:used]] += 1
        take = 2 * (take - used)
    return lengths


class HuffmanCode:
    """The canonical code of token ids with the given code word lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        spans = 1 << (LONGEST - lengths)
        self.table_id = np.repeat(ids.astype(np.uint32), spans)
        self.table_length = np.repeat(lengths.astype(np.uint8), spans)
        self.length = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.word = np.zeros(len(self.length), np.uint64)
        self.length[ids] = lengths
        # Code words stand at the top of 64 bits.
        self.word[ids] = (np.cumsum(spans) - spans).astype(np.uint64) << np.uint64(64 - LONGEST)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words, first word of each document, bit offset of each token in its document)."""
        length = self.length[ids]
        ends = np.cumsum(length)
        last = np.cumsum(sizes) - 1
        bits = np.diff(ends[last], prepend=0)
        first = np.concatenate([[0], np.cumsum((bits + 63) // 64)])
        offset = ends - length - np.repeat(ends[last] - bits, sizes)
        at = offset + np.repeat(first[:-1] * 64, sizes)
        cell, shift = at >> 6, (at & 63).astype(np.uint64)
        word = self.word[ids]
        begins = np.flatnonzero(np.diff(cell, prepend=-1))
        out = np.zeros(first[-1], np.uint64)
        out[cell[begins]] = np.bitwise_or.reduceat(word >> shift, begins)
        over = np.flatnonzero((at & 63) + length > 64)
        out[cell[over] + 1] |= word[over] << (np.uint64(64) - shift[over])
        return out, first, offset

    def decode(self, words: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of all stretches that start at the bit positions ``at``, one after another."""
        order = np.argsort(-sizes, kind="stable")
        at, left = at[order].astype(np.int64), sizes[order]
        to = (np.cumsum(sizes) - sizes)[order]
        out = np.empty(int(sizes.sum()), np.uint32)
        words = np.append(words, np.uint64(0))
        active = np.searchsorted(-left, -np.arange(int(left[0]) if len(left) else 0), side="left")
        for step, n in enumerate(active):
            p = at[:n]
            cell, shift = p >> 6, (p & 63).astype(np.uint64)
            ahead = (words[cell] << shift) | ((words[cell + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
            key = (ahead >> np.uint64(64 - LONGEST)).astype(np.int64)
            out[to[:n] + step] = self.table_id[key]
            p += self.table_length[key]
        return out


class PieceEncoder:
    """Token ids of short pieces of text by a byte-level BPE tokenizer.

    A word of letters is one unit for the tokenizer's model and needs no
    splitting first; punctuation behind a word is a unit of its own, and so is a
    single line feed between words.  All other pieces take the tokenizer's whole
    path.
    """

    BEHIND = "".join(c for c in string.punctuation if c != "'")

    def __init__(self, tokenizer: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = special_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.dtype = np.dtype(_width(self.tokenizer.get_vocab_size()))
        self.width, self.letter = self.dtype.itemsize, self.dtype.char
        self.characters = dict(enumerate(byte_characters()))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.space = self.characters[ord(" ")]
        self.units: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.letter}", *ids)

    def unpack(self, ids: bytes) -> np.ndarray:
        return np.frombuffer(ids, self.dtype)

    def unit(self, text: str) -> bytes:
        found = self.units.get(text)
        if found is None:
            if text.isascii() and text.isprintable():
                letters = text.replace(" ", self.space)
            else:
                letters = text.encode().decode("latin-1").translate(self.characters)
            found = self._packed([t.id for t in self.model.tokenize(letters)])
            if len(self.units) >= 1 << 19:
                self.units.clear()
            self.units[text] = found
        return found

    def __call__(self, text: str) -> bytes:
        if len(text) < 60:
            word = text.rstrip(self.BEHIND)
            if word.removeprefix(" ").isalpha():
                return self.unit(word) + (self.unit(text[len(word) :]) if len(word) < len(text) else b"")
            line, feed, following = text.partition("\n")
            if line and following and not line[-1].isspace() and not following[0].isspace():
                return self(line) + self.unit(feed) + self(following)
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


#: Stands before each text, so that its first piece is told from one behind a space.
START = "\x00"


class TextEncoder:
    """Token ids of whole batches of texts; every distinct piece is encoded once."""

    def __init__(self, tokenizer: str):
        self.encoder = PieceEncoder(tokenizer)
        # A text with the mark behind a space is encoded whole, since its pieces could be mistaken.
        self.whole = [*self.encoder.special, " " + START]
        self.pieces = DistinctPieces(self._encode)

    def _encode(self, pieces: list[str]) -> Encoded:
        found = [self.encoder(p[1:] if p.startswith(START) else " " + p) for p in pieces]
        return self.encoder.unpack(b"".join(found)), np.array(list(map(len, found))) // self.encoder.width

    def __call__(self, texts: pa.Array) -> Encoded:
        """Ids of all texts one after another, and how many each one has; none for NULL."""
        marked = pc.binary_join_element_wise(START, pc.fill_null(texts, ""), "")
        pieces, counts = pieces_of(marked, self.whole)
        return self.pieces.texts(self.pieces.rows(pieces), counts)


@lru_cache(maxsize=2)
def _text_encoder(tokenizer: str) -> TextEncoder:
    """One encoder, with the pieces it has met, for all tasks of a Python worker."""
    return TextEncoder(tokenizer)


def _width(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the ids of each text with the end id, in two bytes each where the vocabulary allows."""

    width = np.dtype(_width(Tokenizer.from_str(tokenizer).get_vocab_size()))
    end = np.array([END_ID], width).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _text_encoder(tokenizer)
        for batch in in_slices(batches, 1):
            ids, sizes = encoder(batch.column(1))
            packed, ends = ids.astype(width).tobytes(), width.itemsize * np.cumsum(sizes)
            starts = ends - width.itemsize * sizes
            own = pa.array((packed[a:b] + end for a, b in zip(starts.tolist(), ends.tolist())), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), own], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def _flat(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column as one array, and how many each row has."""
    parts = [v.as_py() for v in column]
    return np.frombuffer(b"".join(parts), dtype), np.array([len(p) for p in parts], np.int64) // np.dtype(dtype).itemsize


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every document of ``docs`` (doc_id, text) into a new token file folder.

    A NULL or empty text holds the end id alone.  Rows that share a doc_id
    stand next to each other, rows without one stand first.
    """
    spark = docs.sparkSession
    width = _width(Tokenizer.from_str(tokenizer).get_vocab_size())
    ids = stored(token_ids(docs, tokenizer), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in in_slices(batches, 0):
            own = np.bincount(_flat(batch.column(0), width)[0])
            if len(own) > len(total):
                own, total = total, own
            total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values("id")
    used, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    rows = [(int(i), int(n)) for i, n in zip(used, lengths)]
    spark.createDataFrame(rows, "id long, length int").coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(used, lengths)
        for batch in in_slices(batches, 1, 2 << 20):
            tokens, sizes = _flat(batch.column(1), width)
            words, first, offset = code.encode(tokens, sizes)
            packed = words.astype(">u8").tobytes()
            starts = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array((packed[8 * a : 8 * b] for a, b in zip(first, first[1:])), pa.binary()),
                    pa.array((offset[s : s + n : STRETCH] for s, n in zip(starts, sizes)), pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_tokens", "bits", "checkpoints"],
            )

    # Rows are put in order before they are packed: finding the ranges reads them once more.
    order = ["doc_id", F.xxhash64("ids")]
    ordered = ids.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    blocks = ordered.mapInArrow(pack, "doc_id long, n_tokens long, bits binary, checkpoints array<long>")
    blocks.select(F.monotonically_increasing_id().alias("place"), "*").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """place, doc_id, n_tokens and ids (little-endian unsigned 32-bit) of every document."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    used, lengths = code["id"].to_numpy(np.int64), code["length"].to_numpy(np.int64)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HuffmanCode(used, lengths)
        for batch in in_slices(batches, 3, 2 << 20):
            sizes = batch.column(2).to_numpy()
            words, held = _flat(batch.column(3), ">u8")
            marks = batch.column(4)
            per_row = np.diff(marks.offsets.to_numpy())
            at = marks.flatten().to_numpy() + np.repeat((np.cumsum(held) - held) * 64, per_row)
            stretch = np.full(len(at), STRETCH)
            stretch[np.cumsum(per_row) - 1] = sizes - (per_row - 1) * STRETCH
            ids = table.decode(words.astype(np.uint64), at, stretch).astype("<u4").tobytes()
            ends = 4 * np.cumsum(sizes)
            own = pa.array((ids[b - 4 * n : b] for b, n in zip(ends, sizes)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], own], names=["place", "doc_id", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").select("place", "doc_id", "n_tokens", "bits", "checkpoints")
    return blocks.mapInArrow(unpack, "place long, doc_id long, n_tokens long, ids binary")


def token_index(tokens: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and crc32 of the ids.

    ``tokens`` is what :func:`read_token_files` returns.  Starts are summed
    within each file and the files' totals added, so no task sees all rows.
    """
    rows = stored(
        tokens.select(F.shiftright("place", 33).alias("file"), "place", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-index"
    )
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")).select("file", before(Window.orderBy("file")).alias("ahead"))
    own = rows.withColumn("inside", before(Window.partitionBy("file").orderBy("place")))
    return own.join(files, "file").select("doc_id", (F.col("ahead") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of ``documents`` to the shared folder and index what they hold."""
    path = run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, data_dir, "documents"), path, read_tokenizer())
    return token_index(read_token_files(spark, path))

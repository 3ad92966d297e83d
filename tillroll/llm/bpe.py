"""BPE encoding and decoding with a byte-level vocabulary.

A text is split into words.  Each word becomes a doubly linked list of symbols,
one for each byte, and a priority queue holds the merges of neighbours by rank.
The best merge is taken again and again; queue entries whose symbols have
changed since are stale and skipped.  Decoding joins the vocabulary's strings.

The tokenizer file is read on the driver and sent to the tasks, so executors
need no copy of it.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus
from tillroll.llm.pieces import PieceCache

#: Unicode white space, as the split pattern means it.
_S = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Public split pattern of byte-level BPE vocabularies: endings, letters, numbers, other signs, white space.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if visible, else the next from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Bpe:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocab: dict[str, int] = spec["model"]["vocab"]
        characters = byte_characters()
        self.byte_ids = [vocab[c] for c in characters]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        of = {c: b for b, c in enumerate(characters)}
        self.strings = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.strings[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.pieces = PieceCache(self._piece, self.special)

    def merge_word(self, word: bytes) -> list[int]:
        """Symbols of one word after all merges."""
        ids = [self.byte_ids[b] for b in word]
        merges, end = self.merges, len(ids)
        following, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        queue = [(m[0], i, ids[i], ids[i + 1], m[1]) for i in range(end - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = following[i]
            if ids[i] != left or j == end or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            following[i] = k = following[j]
            if k < end:
                before[k] = i
                if m := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (m[0], i, merged, ids[k], m[1]))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], merged))):
                heapq.heappush(queue, (m[0], h, ids[h], merged, m[1]))
        return [x for x in ids if x >= 0]

    def _piece(self, text: str) -> bytes:
        out = []
        for part in self.cut.split(text) if self.cut else (text,):
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            for word in WORDS.findall(part):
                found = self.words.get(word)
                if found is None:
                    found = np.array(self.merge_word(word.encode()), "<u4").tobytes()
                    if len(self.words) >= 1 << 17:
                        self.words.clear()
                    if len(word) < 100:
                        self.words[word] = found
                out.append(found)
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; none for NULL."""
        return self.pieces.encode_text(text)

    def decode(self, ids: bytes | None) -> str:
        strings = self.strings
        return b"".join([strings[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(tokenizer: str) -> Bpe:
    """One vocabulary, with the words it has met, for all tasks of a Python worker."""
    return Bpe(tokenizer)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_column(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column, as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _vocabulary(tokenizer)
        for texts in batches:
            yield pa.array((bpe.encode(t.as_py()) for t in texts), pa.binary())

    return encode(text)


def decode_column(ids: Column, tokenizer: str) -> Column:
    """The text that a column of token ids stands for."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _vocabulary(tokenizer)
        for ids in batches:
            yield pa.array((bpe.decode(i.as_py()) for i in ids), pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and decoded text for every document.

    ``docs`` has doc_id and text; other columns are ignored.  A NULL or empty
    text has no ids and decodes to an empty text.  Each row is encoded on its
    own, so repeated documents each get a row and an empty table gives none.
    Both directions run in one Python worker, which shares the vocabulary.
    """

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _vocabulary(tokenizer)
        for texts in batches:
            ids = pa.array((bpe.encode(t.as_py()) for t in texts), pa.binary())
            decoded = pa.array((bpe.decode(i.as_py()) for i in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return docs.select("doc_id", both("text").alias("both")).select("doc_id", "both.ids", "both.decoded")


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text, for every document."""
    return round_trip(docs, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the text of every row of ``documents``."""
    return encode_and_decode(read_corpus(spark, data_dir, "documents"), read_tokenizer())

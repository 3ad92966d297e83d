"""Benchmark decontamination by templates.

Benchmark questions leak into a corpus word for word, and also with other
numbers, names or units.  Texts are compared in windows of eight words, in two
forms: the plain lower-cased words, and a template in which numbers, units and
names (runs of capitalised words) are replaced by typed placeholders.  Windows
of documents and questions are joined by their hash.

Where several windows of one question lie close together in a document, the
values behind the placeholders must agree: each value of the question stands
for one value of the document, and windows that say otherwise do not count.  A
document that holds at least half of a question's words like this is
contaminated by it.

A bit map of the questions' hashes, of fixed size, goes to every task, so only
windows that very likely occur in a question reach the join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import in_slices, read_corpus, stored

WINDOW = 8
#: Shorter questions cannot be told from common phrases.
LEAST_WORDS = 3
#: Questions under this many words must stand alone, as a sentence or a line.
PHRASE_WORDS = 5
#: A template needs this many words besides its placeholders.
ORDINARY_WORDS = 4
#: Matches of one question belong together if the text in between grew or shrank by no more words.
SHIFT = 4
MAP_BITS = 22
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: Units of measure and money.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons ounce ounces pound pounds ml l liter liters "
    "litre litres second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent km/h mph degrees".split()
)
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_NUMBER = re.compile(r"[\d.,:/-]*\d[\d.,:/-]*")
#: Marks the last word of a line.
LINE_END = "\x00"
_SENTENCE_END = re.compile(rf"[.!?:{LINE_END}][^\w]*$")


class Text(NamedTuple):
    """The words of several texts, one after another; those without a letter or digit are left out."""

    cores: np.ndarray  # number of each word
    plain: np.ndarray
    template: np.ndarray
    kind: np.ndarray  # 0: ordinary word, 1: number or unit, 2: name
    last: np.ndarray  # whether a sentence or line ends with the word
    text: np.ndarray  # which text the word belongs to


class Windows(NamedTuple):
    """Runs of words with their hash: first word, number of words, and how many the window counts."""

    at: np.ndarray
    length: np.ndarray
    size: np.ndarray
    hash: np.ndarray
    template: np.ndarray


class Words:
    """What each raw word that a task has met contributes to both forms of a text."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        """Start again without any word, to bound the memory of long tasks."""
        self.known: dict[str, int] = {}
        self.core: list[str] = []
        self.digests = np.zeros((0, 2), np.uint64)
        self.flags = np.zeros((0, 2), np.int8)

    def _learn(self, raws: list[str]) -> None:
        digests, flags = [], []
        for raw in raws:
            core = _EDGES.sub("", raw)
            low = core.lower()
            kind = NUMBER if _NUMBER.fullmatch(core) else UNIT if low in UNITS else NAME if core[:1].isupper() else ""
            digests.append((xxhash.xxh64_intdigest(low), xxhash.xxh64_intdigest(kind or low)))
            flags.append((-1 if not core else 2 if kind == NAME else 1 if kind else 0, bool(_SENTENCE_END.search(raw))))
            self.known[raw] = len(self.core)
            self.core.append(low)
        self.digests = np.concatenate([self.digests, np.array(digests, np.uint64)])
        self.flags = np.concatenate([self.flags, np.array(flags, np.int8)])

    def read(self, texts: pa.Array) -> Text:
        """All words of a batch of texts; NULL has none."""
        if len(self.core) > 1 << 20:
            self.forget()
        parts = pc.utf8_split_whitespace(pc.replace_substring(pc.fill_null(texts, ""), "\n", LINE_END + " "))
        numbered = parts.flatten().dictionary_encode()
        raws = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [raw for raw in raws if raw not in self.known]:
            self._learn(new)
        rows = np.fromiter(map(self.known.__getitem__, raws), np.int64, len(raws))[numbered.indices.to_numpy()]
        text = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
        real = self.flags[rows, 0] >= 0
        rows, text = rows[real], text[real]
        digests, flags = self.digests[rows], self.flags[rows]
        return Text(rows, digests[:, 0], digests[:, 1], flags[:, 0], flags[:, 1] > 0, text)

    def values(self, text: Text, at: int, length: int) -> list[str]:
        """The values behind the placeholders of a window; a run of names is one value."""
        found: list[str] = []
        for i in range(at, at + length):
            if text.kind[i] == 2 and i > at and text.kind[i - 1] == 2:
                found[-1] += " " + self.core[text.cores[i]]
            elif text.kind[i]:
                found.append(self.core[text.cores[i]])
        return found


def _window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x100000001B3) + hashes[k : k + len(total)]
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return total ^ (total >> np.uint64(29))


def windows(text: Text, size: int, in_use: np.ndarray | None = None) -> Windows:
    """All windows of ``size`` words or placeholders that lie within one text.

    Templates without a placeholder equal the plain words and are left out.
    ``in_use`` holds a flag for the leading bits of each hash to keep.
    """
    follows = np.zeros(len(text.kind), bool)
    follows[1:] = (text.kind[1:] == 2) & (text.kind[:-1] == 2) & (text.text[1:] == text.text[:-1])
    found = []
    for is_template, place in ((False, np.arange(len(text.kind))), (True, np.flatnonzero(~follows))):
        hashes = _window_hashes((text.template if is_template else text.plain)[place], size)
        keep = np.ones(len(hashes), bool) if in_use is None else in_use[hashes >> np.uint64(64 - MAP_BITS)]
        first = np.flatnonzero(keep)
        first = first[text.text[place[first]] == text.text[place[first + size - 1]]]
        if is_template:
            open_ = np.append(0, np.cumsum(text.kind[place] > 0))
            held = open_[first + size] - open_[first]
            first = first[(held > 0) & (size - held >= min(ORDINARY_WORDS, size))]
        at = place[first]
        # A window ends behind the whole run of names that it ends with.
        after = np.append(place, len(text.kind))[first + size]
        end = np.minimum(after, np.searchsorted(text.text, text.text[at], side="right"))
        found.append((at, end - at, np.full(len(at), size), hashes[first].view(np.int64), np.full(len(at), is_template)))
    return Windows(*map(np.concatenate, zip(*found)))


def question_windows(benchmark: DataFrame) -> DataFrame:
    """All windows of the questions (item_id, text) of at least three words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            text = words.read(batch.column(1))
            count = np.bincount(text.text, minlength=len(batch))
            first = np.cumsum(count) - count
            rows = []
            for size in range(LEAST_WORDS, WINDOW + 1):
                found = windows(text, size)
                for at, length, _, hash_, template in zip(*(c.tolist() for c in found)):
                    own = int(text.text[at])
                    # Shorter windows serve questions that are no longer than they are.
                    if size == WINDOW or (length == count[own] and (size >= PHRASE_WORDS or not template)):
                        slots = words.values(text, at, length) if template else []
                        rows.append((batch.column(0)[own].as_py(), int(count[own]), size, at - int(first[own]), length, hash_, slots))
            names = ["item_id", "words", "size", "offset", "length", "hash", "slots"]
            kinds = [pa.int64()] * 6 + [pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)

    schema = "item_id long, words long, size long, offset long, length long, hash long, slots array<string>"
    return benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").mapInArrow(cut, schema)


def _key(text: str = "text") -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def matched_share(matches: list[dict], words: int) -> tuple[float, int]:
    """Share of a question's words found together in one place of a document, and where that place starts.

    ``matches`` are its windows in the document, each with the question's and the document's values.
    """
    best = (0.0, 0)
    matches = sorted(matches, key=lambda m: (m["at"] - m["offset"], m["at"]))
    breaks = [i for i, (a, b) in enumerate(zip(matches, matches[1:]), 1) if b["at"] - b["offset"] - a["at"] + a["offset"] > SHIFT]
    for begin, end in zip([0, *breaks], [*breaks, len(matches)]):
        near = matches[begin:end]
        votes = Counter(pair for m in near for pair in zip(m["slots"], m["values"]))
        stands_for = {slot: value for (slot, value), _ in reversed(votes.most_common())}
        agreed = [m for m in near if all(stands_for[s] == v for s, v in zip(m["slots"], m["values"]))]
        covered = {i for m in agreed for i in range(m["offset"], m["offset"] + m["length"])}
        if agreed:
            best = max(best, (len(covered) / words, -min(m["at"] for m in agreed)))
    return best[0], -best[1]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Documents that hold benchmark questions: doc_id, text_hash, item_id, start and share.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  start is the first matching word (words of punctuation alone
    not counted) and share the part of the question's words that matches there.
    Each document and question appear once, at the best place, of equal ones the
    first; repeated rows give one result.  NULL and empty texts hold nothing.
    Questions of three or four words must stand alone as a sentence or a line;
    shorter ones cannot be recognised.
    """
    spark = docs.sparkSession
    questions = stored(question_windows(benchmark), "question-windows")
    cell = F.shiftrightunsigned("hash", 64 - MAP_BITS)
    used = questions.select(cell.cast("int").alias("cell")).distinct().toArrow()["cell"].to_numpy()
    sizes = sorted(r["size"] for r in questions.select("size").distinct().collect())
    in_use = np.zeros(1 << MAP_BITS, bool)
    in_use[used] = True
    shared = spark.sparkContext.broadcast(np.packbits(in_use))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words = np.unpackbits(shared.value).astype(bool), Words()
        for batch in in_slices(batches, 2):
            text = words.read(batch.column(2))
            first = np.searchsorted(text.text, np.arange(len(batch)))
            for size in sizes:
                found = windows(text, size, known)
                own, end = text.text[found.at], found.at + found.length
                before = np.append(True, text.last)[found.at] | (found.at == first[own])
                behind = text.last[end - 1] | (np.append(text.text, -1)[end] != own)
                values = [
                    words.values(text, at, length) if template else []
                    for at, length, template in zip(found.at.tolist(), found.length.tolist(), found.template.tolist())
                ]
                row = pa.array(own)
                columns = [batch.column(0).take(row), batch.column(1).take(row), pa.array(found.at - first[own]), pa.array(found.size)]
                columns += [pa.array(found.hash), pa.array(before & behind), pa.array(values, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "at", "size", "hash", "alone", "values"])

    def judge(key: tuple[pa.Scalar, ...], matches: pa.Table) -> pa.Table:
        share, start = matched_share(matches.to_pylist(), matches["words"][0].as_py())
        kept = [0] if share >= least_share else []
        row = [k.as_py() for k in key] + [start, share]
        kinds = [pa.int64()] * 4 + [pa.float64()]
        return pa.table([pa.array([row[c] for _ in kept], kind) for c, kind in enumerate(kinds)], names=["doc_id", "text_hash", "item_id", "start", "share"])

    schema = "doc_id long, text_hash long, at long, size long, hash long, alone boolean, values array<string>"
    hits = docs.select(F.col("doc_id").cast("long"), _key().alias("text_hash"), "text").mapInArrow(look_up, schema)
    matches = hits.join(questions, ["hash", "size"]).where(F.col("alone") | (F.col("words") >= PHRASE_WORDS))
    return matches.groupBy("doc_id", "text_hash", "item_id").applyInArrow(
        judge, "doc_id long, text_hash long, item_id long, start long, share double"
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question, with all of their columns."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("leak_id")) & (_key("row.text") == F.col("leak_hash"))
    return rows.join(leaks, same, "left_anti").select("row.*")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a question of ``benchmark``, once for each question."""
    leaks = find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "start", "share")

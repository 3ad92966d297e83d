"""SimHash near-duplicates: fingerprints linked at a small number of differing bits.

A document's 64-bit fingerprint has a bit set where over half of its shingles'
hashes have it.  Fingerprints at no more than ``max_bits`` differing bits are
found in two steps.

1. The 64 bits are cut into ``max_bits + 1`` blocks.  Two near fingerprints
   agree on at least one whole block, so distinct fingerprints are grouped once
   for each block by some of the bits in it, as many as leave groups of a good
   size.  Very large tables use one block more and match on two, which leaves
   more bits to group by.  Groups above a size are dealt out as pairs of parts,
   so no task gets more than two parts.
2. Inside a group a hierarchical index finds the links.  Fingerprints are sorted
   by Gray rank, which puts similar ones side by side; each node of the tree
   holds the bits that all fingerprints below it share.  Pairs of nodes are
   compared from the top: when the shared bits alone differ too much, the whole
   pair of groups is pruned, and so it is when both are already connected.

Each group reports only the links that connect it, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus, stored
from tillroll.llm.links import components, local_roots

FAN = 8
#: Fingerprints in a group that the index searches.
GROUP = 500


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    line = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    n = len(words) - size + 1
    for k in range(0, n, 1 << 16):
        spans = zip(starts[k : min(n, k + (1 << 16))], ends[k + size - 1 :])
        hashes = np.array([digest(line[a : b - 1], 42) for a, b in spans], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return fingerprints(text)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the order of the Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Fingerprints in Gray order with, for each group of neighbours, the bits that they share."""

    def __init__(self, prints: np.ndarray):
        self.order = np.argsort(gray_rank(prints), kind="stable")
        leaf = prints[self.order]
        self.levels = [(leaf, leaf)]
        while len(leaf) > FAN:
            ones, any_ = self.levels[-1]
            cuts = np.arange(0, len(ones), FAN)
            self.levels.append((np.bitwise_and.reduceat(ones, cuts), np.bitwise_or.reduceat(any_, cuts)))
            leaf = cuts

    def links(self, max_bits: int, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
        """Links, as positions in the given array, that connect all near fingerprints."""
        n = len(self.order)
        leaf = self.levels[0][0]
        near = np.flatnonzero(np.bitwise_count(leaf[1:] ^ leaf[:-1]) <= max_bits)
        a, b = [near], [near + 1]
        root = local_roots(n, near, near + 1)
        top = len(self.levels) - 1
        i, j = np.triu_indices(len(self.levels[top][0]))
        stack = [(top, i, j)]
        while stack:
            level, i, j = stack.pop()
            if len(i) > block:
                stack += [(level, i[k : k + block], j[k : k + block]) for k in range(0, len(i), block)]
                continue
            ones, any_ = self.levels[level]
            # Bits that are set in all of one group and in none of the other.
            apart = np.bitwise_count((ones[i] & ~any_[j]) | (ones[j] & ~any_[i]))
            keep = apart <= max_bits
            if level == 0:
                keep &= root[i] != root[j]
                i, j = i[keep], j[keep]
                if len(i):
                    a.append(i)
                    b.append(j)
                    root = local_roots(n, root[i], root[j])[root]
                continue
            span = FAN**level
            first = np.arange(0, n, span)
            low, high = np.minimum.reduceat(root, first), np.maximum.reduceat(root, first)
            keep &= ~((low[i] == high[i]) & (low[j] == high[j]) & (low[i] == low[j]))
            i, j = i[keep], j[keep]
            size = len(self.levels[level - 1][0])
            down = np.arange(FAN)
            left = np.repeat(i[:, None] * FAN + down, FAN, axis=1).ravel()
            right = np.tile(j[:, None] * FAN + down, FAN).ravel()
            valid = (left < size) & (right < size) & (left <= right)
            stack.append((level - 1, left[valid], right[valid]))
        a, b = np.concatenate(a), np.concatenate(b)
        return self.order[a], self.order[b]


def block_masks(max_bits: int, rows: int, group: int = GROUP) -> list[int]:
    """Masks of the bits to group by, as signed 64-bit numbers.

    Any two fingerprints at ``max_bits`` differing bits agree under one of them.
    Random fingerprints form groups of about ``group``; a smaller table is one group.
    """
    wanted = max(0, round(np.log2(max(rows, 1) / group)))
    if not wanted:
        return [0]
    agree = 1 if wanted <= 64 // (max_bits + 1) else 2
    width = 64 // (max_bits + agree)
    bits = (1 << min(width, -(-wanted // agree))) - 1
    masks = [sum(bits << width * k for k in blocks) for blocks in combinations(range(max_bits + agree), agree)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _connect(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between equal ``group`` values: (print, smallest connected print), sorted input."""
    n = len(prints)
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(cuts, n))
    a, b = [], []
    small = np.repeat(sizes <= 2 * FAN, sizes)
    for step in range(1, 2 * FAN):
        at = np.flatnonzero(small[:-step] & (group[step:] == group[:-step])) if step < n else []
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        a.append(at)
        b.append(at + step)
    for start, size in zip(cuts[sizes > 2 * FAN], sizes[sizes > 2 * FAN]):
        i, j = GrayTree(prints[start : start + size]).links(max_bits)
        a.append(start + i)
        b.append(start + j)
    if not a:
        return prints[:0], prints[:0]
    root = local_roots(n, np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, max_bits: int = 4, most: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``max_bits`` differing bits or fewer.

    ``prints`` has distinct fingerprints in the column print.  ``most``: size
    from which a group of equal blocks is dealt out as pairs of parts.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("blocks"), F.lit(m).alias("mask")) for k, m in enumerate(block_masks(max_bits, prints.count()))])
    keyed = prints.select("print", F.explode(masks).alias("m")).select(
        "print", "m.blocks", F.col("print").bitwiseAND(F.col("m.mask")).alias("bits")
    )
    large = keyed.groupBy("blocks", "bits").count().where(F.col("count") > most)
    large = large.select("blocks", "bits", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other)
    )
    dealt = (
        keyed.join(large, ["blocks", "bits"], "left")
        .withColumn("pair", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pairs)))
        .select(F.xxhash64("blocks", "bits", "pair").alias("group"), "print")
    )

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            end = np.searchsorted(held[0], held[0][-1]) if held.shape[1] else 0
            if end < 1 << 16:
                continue
            yield _links(held[:, :end])
            held = held[:, end:]
        yield _links(held)

    def _links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _connect(rows[0], rows[1].view(np.uint64), max_bits) if rows.shape[1] else (rows[0], rows[0])
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(connect, "a long, b long")


def _fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, text_hash and print of every document, written once."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    prints = docs.select("doc_id", text_hash.alias("text_hash"), fingerprint_column(F.col("text"), shingle).alias("print"))
    return stored(prints, "fingerprints")


def _roots(prints: DataFrame, max_bits: int) -> DataFrame:
    """(print, root) for every fingerprint that has a near one."""
    return components(near_links(prints.select("print").distinct(), max_bits)).withColumnRenamed("node", "print")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id for every document.

    ``docs`` has doc_id and text; other columns are ignored.  component_id is
    the smallest doc_id that can be reached over links, the document's own
    included; it is NULL only where no document of the component has an id.
    Texts without a word share fingerprint zero, repeated rows are linked like
    other copies, and an empty table gives an empty result.
    """
    prints = _fingerprints(docs, shingle)
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    grouped = first.join(_roots(prints, max_bits), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(smallest, "root").select("print", "component_id")
    return prints.join(of_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each component of near-duplicates, with all of its columns.

    The document with the smallest doc_id stays, or one without an id where the
    component has no other; of texts that share that id, the one with the
    smallest hash.  Further columns pass through whatever their names.
    """
    prints = _fingerprints(docs, shingle)
    named = prints.join(_roots(prints, max_bits), "print", "left").withColumn("root", F.coalesce("root", "print"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    chosen = named.groupBy("root").agg(F.min(order).alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash")
    )
    # Repeated rows fold into one before the shuffle, so a popular copy is no hot key.
    rows = docs.select(F.struct("*").alias("row")).groupBy(
        F.col("row.doc_id").alias("doc_id"), F.xxhash64(F.coalesce("row.text", F.lit(""))).alias("text_hash")
    ).agg(F.first("row").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(chosen, same, "left_semi").select("row.*")


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every row of ``documents`` with its near-duplicates."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))

"""Encoding a batch of texts by encoding each of its distinct pieces once.

Texts are cut in front of every single space, where byte-level and piece-wise
BPE vocabularies alike begin a new word.  Arrow numbers the distinct pieces of
a batch, only those not met before are tokenized, and the ids of whole texts
are put together by position, without a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: A space at either end of a text or next to other white space: part of a run that may be one token.
RUNS = rf"{_WHITE} | {_WHITE}|^ | $"

#: What an encoder returns for a list of pieces: all ids one after another, and how many each piece has.
Encoded = tuple[np.ndarray, np.ndarray]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... of all stretches, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def pieces_of(texts: pa.Array, whole: Iterable[str] = ()) -> tuple[pa.Array, np.ndarray]:
    """(pieces of all texts one after another, number of pieces of each text).

    Texts are split at their spaces.  One with runs of white space, or that
    holds a string of ``whole``, is a single piece.
    """
    single = pc.match_substring_regex(texts, RUNS)
    for name in whole:
        single = pc.or_(single, pc.match_substring(texts, name))
    if not pc.any(single).as_py():
        parts = pc.split_pattern(texts, " ")
        return parts.flatten(), np.diff(parts.offsets.to_numpy())
    parts = pc.split_pattern(pc.if_else(single, "", texts), " ")
    flat, sizes = parts.flatten(), np.diff(parts.offsets.to_numpy())
    uncut = texts.filter(single)
    at = np.arange(len(flat))
    at[(np.cumsum(sizes) - sizes)[single.to_numpy(zero_copy_only=False)]] = len(flat) + np.arange(len(uncut))
    return pa.concat_arrays([flat, uncut.cast(flat.type)]).take(pa.array(at)), sizes


class DistinctPieces:
    """Ids of the pieces met so far under one or more vocabularies.

    Pieces are forgotten when they would take more than about ``room`` bytes.
    """

    def __init__(self, *encoders: Callable[[list[str]], Encoded], room: int = 1 << 27):
        self.encoders, self.room = encoders, room
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids = [np.zeros(0, np.uint32) for _ in self.encoders]
        self.ends = [np.zeros(1, np.int64) for _ in self.encoders]

    def rows(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, valid until the next call."""
        numbered = pieces.dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        new = [w for w, row in zip(words, found) if row is None]
        if new:
            size = sum(map(len, new)) + 100 * len(new)
            if self.held and self.held + size > self.room:
                self._forget()
                return self.rows(pieces)
            self.held += size
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            for k, encode in enumerate(self.encoders):
                ids, sizes = encode(new)
                self.ids[k] = np.concatenate([self.ids[k], ids.astype(np.uint32)])
                self.ends[k] = np.concatenate([self.ends[k], self.ends[k][-1] + np.cumsum(sizes)])
            found = list(map(self.known.__getitem__, words))
        return np.array(found, np.int64)[numbered.indices.to_numpy()]

    def texts(self, rows: np.ndarray, counts: np.ndarray, which: int = 0) -> Encoded:
        """Ids of all texts, which have ``counts`` pieces each, and how many each text has."""
        starts, ends = self.ends[which][:-1][rows], self.ends[which][1:][rows]
        after = np.append(0, np.cumsum(ends - starts))
        return self.ids[which][spread(starts, ends - starts)], np.diff(after[np.append(0, np.cumsum(counts))])

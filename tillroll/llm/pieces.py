"""Cutting texts into pieces that a byte-level BPE tokenizer treats on their own.

A new word always starts at a space that is followed by something other than
white space, so a text may be cut in front of each such space and the pieces
tokenized separately.  Words repeat, so nearly every piece is then a look-up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

_CUT = re.compile(r"(?= \S)")


class PieceCache(dict):
    """Encoded pieces by the text after their leading space; emptied when full."""

    def __init__(self, encode: Callable[[str], bytes], special: Iterable[str] = (), limit: int = 1 << 18):
        super().__init__()
        self.encode, self.special, self.limit = encode, list(special), limit

    def __missing__(self, rest: str) -> bytes:
        if not rest or rest[0].isspace():
            raise KeyError(rest)  # the space in front belongs to a run of white space, not to a word
        if len(self) >= self.limit:
            self.clear()
        found = self.encode(" " + rest)
        if len(rest) < 100:
            self[rest] = found
        return found

    def encode_text(self, text: str | None) -> bytes:
        """The pieces' encodings, joined; nothing for NULL or an empty text.

        A text that names a special token is encoded in one go, because the
        white space before such a token belongs to no word.
        """
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self.encode(text)
        first, *rest = text.split(" ")
        try:
            return b"".join(chain((self.encode(first) if first else b"",), map(self.__getitem__, rest)))
        except KeyError:
            first, *rest = _CUT.split(text)
            return b"".join(chain((self.encode(first) if first else b"",), (self[p[1:]] for p in rest)))

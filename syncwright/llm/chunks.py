"""Tokenising texts chunk by chunk, each different chunk once.

Byte-level BPE with the pattern below never joins a space that precedes a visible character
to what stands before it. So a text whose white space is single spaces and line breaks can be
cut before every space and around every line break, and the pieces encoded on their own.
Texts repeat most of their pieces, which makes a memory of encoded pieces far cheaper than
encoding whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from string import punctuation

import regex

from syncwright.llm.memory import Memory

#: How the vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class _Pieces(Memory):
    """Encoded pieces by text."""

    def __init__(self, encode: Callable[[str], bytes], prefix: str, limit: int, marks: _Pieces | None = None):
        super().__init__(limit)
        self.encode, self.prefix = encode, prefix
        self.marks = self if marks is None else marks

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(punctuation)
        if piece.isalpha():  # letters alone are one match of the pattern
            ids = self.encode(self.prefix + piece)
        elif word.isalpha():  # and so are they before marks, which are the next match
            ids = self[word] + self.marks[piece[len(word) :]]
        else:
            ids = b"".join(map(self.encode, PATTERN.findall(self.prefix + piece)))
        return self.keep(piece, ids, len(piece) + len(ids))


class ChunkEncoder:
    """Encodes texts to ids, four little-endian bytes each.

    ``encode`` gives the ids of one match of the split pattern. ``limit`` bounds the bytes
    of remembered pieces; ``forget`` drops them at the end of a task.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 192 << 20):
        self.first = _Pieces(encode, "", limit // 2)  # pieces at the start of a line
        self.spaced = _Pieces(encode, " ", limit // 2, marks=self.first)  # pieces after a space
        self.newline = encode("\n")

    def forget(self) -> None:
        self.first.clear()
        self.spaced.clear()

    def __call__(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        parts = []
        for line in text.split("\n"):
            head, *rest = line.split(" ")
            # Only single spaces between words. Printable text has no other white space.
            if not head or "" in rest or not (line.isprintable() or line.split() == [head, *rest]):
                return b"".join(map(self.first.__getitem__, PATTERN.findall(text)))
            parts.append(self.first[head])
            parts += map(self.spaced.__getitem__, rest)
            parts.append(self.newline)
        return b"".join(parts[:-1])

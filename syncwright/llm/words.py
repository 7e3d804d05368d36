"""Words of a text as numbers: the basis of shingles and seeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import xxhash

from syncwright.llm.memory import Memory, released

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, with evenly spread bits
MEMORY_BYTES = 96 << 20  # of remembered words in a worker


class _Hashes(Memory):
    """Hashes by word."""

    def __missing__(self, word: bytes) -> int:
        return self.keep(word, xxhash.xxh3_64_intdigest(word), len(word))


@lru_cache(maxsize=1)
def _hashes() -> _Hashes:
    return _Hashes(MEMORY_BYTES)


def hashing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` over a task's batches, after which the hashes of its words are forgotten."""
    return lambda batches: released(work(batches), lambda: _hashes().clear())


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in order.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A null
    text has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread one-to-one over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * MULTIPLIER
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash per position of the words at the given offsets from it, in order."""
    count = max(0, len(words) - offsets[-1])
    total = np.zeros(count, np.uint64)
    for offset in offsets:
        total = total * MULTIPLIER + words[offset : offset + count]
    return mixed(total)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The different runs of ``size`` words as sorted 64-bit hashes.

    A text of fewer words is one run; a text without words has none.
    """
    words = word_hashes(text)
    return np.unique(window_hashes(words, tuple(range(min(size, len(words)))))) if len(words) else words

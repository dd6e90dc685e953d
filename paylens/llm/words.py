"""Vectorised hashing of the words and characters of many texts at once.

Texts are laid end to end as code points.  A prefix sum of
``character * BASE**position`` modulo 2**64 gives the hash of any stretch of
text in constant time, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
CHUNK_CHARS = 1 << 18

_below = np.arange(129)
_space = (_below == 32) | ((_below >= 9) & (_below <= 13))
_letter = np.array([chr(c).isalnum() or c == 128 for c in _below])
#: Class of each character: 0 separates words.  Code points from 128 share the last entry.
BY_SPACE = np.where(_space, 0, 1).astype(np.uint8)
LETTERS_AND_SYMBOLS = np.where(_space, 0, np.where(_letter, 1, 2)).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over the whole range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: np.uint64) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return up(BASE), up(INVERSE)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def chunks(texts: Iterable[str | None], most: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``most`` characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


def word_hashes(texts: list[str], classes: np.ndarray = BY_SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one entry more than texts).

    A word is a longest run of characters of one class other than 0.
    """
    points = code_points("\n".join(texts))
    if not len(points):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    kind = np.concatenate(([0], classes[np.minimum(points, 128)], [0])).astype(np.uint8)
    change = kind[1:] != kind[:-1]
    starts = np.flatnonzero(change[:-1] & (kind[1:-1] != 0))
    ends = np.flatnonzero(change[1:] & (kind[1:-1] != 0)) + 1
    power, inverse = _powers(max(CHUNK_CHARS * 2, 1 << int(len(points)).bit_length()))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * power[:len(points)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return hashes, np.searchsorted(starts, begins)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = mixed(total + words[k:len(words) - size + 1 + k] + np.uint64(k + 1))
    return np.unique(total)

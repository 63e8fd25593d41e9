"""64-bit hashes of the words and word n-grams of many texts at once, in numpy.

A word's hash is a polynomial over its bytes, taken from running sums over
the whole buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 16  # small enough for the processor's cache
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    up, down = np.full(size, _ODD), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def byte_codes(separators: bytes, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit code per byte value and the mask of separators; A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        codes[65:91] = codes[97:123]
    gap = np.zeros(256, dtype=bool)
    gap[list(separators)] = True
    return codes, gap


#: Words end at a space or one of the control characters from tab to carriage return.
WHITE_SPACE = byte_codes(b" \t\n\v\f\r")


def word_hashes(texts: Sequence[bytes], table: tuple[np.ndarray, np.ndarray] = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first byte of each word in its text, number of words per text) of UTF-8 texts."""
    codes, gap = table
    separator = bytes([int(np.flatnonzero(gap)[0])])
    data = np.frombuffer(separator.join(texts) + separator, dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    found, places = [], []
    lo = 0
    while lo < len(data):
        hi = min(len(data), lo + BLOCK_BYTES)
        while not gap[data[hi - 1]]:  # end the block after a separator
            more = np.flatnonzero(gap[data[hi : hi + BLOCK_BYTES]])
            hi = hi + int(more[0]) + 1 if len(more) else min(len(data), hi + BLOCK_BYTES)
        part = data[lo:hi]
        inside = ~gap[part]
        turns = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
        start, end = turns[::2], turns[1::2]
        up, down = _powers(max(2 * BLOCK_BYTES, 1 << int(len(part)).bit_length()))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes[part] * up[: len(part)])))
        found.append(mix((sums[end] - sums[start]) * down[start]))
        places.append(start + lo)
        lo = hi
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    place = np.concatenate(places)
    owner = np.searchsorted(ends, place, side="right")
    return np.concatenate(found), place - (ends - [len(t) + 1 for t in texts])[owner], np.bincount(owner, minlength=len(texts))


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; one for the whole sequence if it is shorter, none if empty."""
    size = min(size, len(words))
    if size == 0:
        return words[:0]
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + len(total)]
        total *= _ODD
    return mix(total + np.uint64(size))


def distinct_ngrams(texts: Sequence[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct word n-grams of each text."""
    hashes, _, counts = word_hashes(texts)
    grams = ngrams(hashes, size)  # those that cross from one text to the next are skipped below
    at = 0
    for n in counts.tolist():
        own = np.sort(grams[at : at + n - size + 1]) if n >= size else ngrams(hashes[at : at + n], size)
        yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) > 1 else own
        at += n

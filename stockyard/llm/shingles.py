"""Hashed word shingles of texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BASE = 0x100000001B3
_SHIFT = np.uint64(32)


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[1], np.full(size - 1, _BASE)]).astype(np.uint64), dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word of a text; words are parted by ASCII white space, and A-Z count as a-z."""
    data = np.frombuffer(text.encode(), np.uint8)
    visible = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(np.concatenate([[False], visible, [False]]).view(np.int8))
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = stops - starts
    letters = data[visible].astype(np.uint64)
    letters[(letters >= 65) & (letters <= 90)] += np.uint64(32)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    longest = 1 << int(lengths.max()).bit_length()
    return _mixed(np.add.reduceat(_mixed(letters + np.uint64(1)) * _powers(max(longest, 1024))[place], begins))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``words`` words.

    A text with fewer words has them all as its one shingle; without words the
    set is empty.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        total = _mixed(total) + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(_mixed(total))

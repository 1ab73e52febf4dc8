"""Shingle sets and circulant MinHash signatures of texts.

Two permutations of the 32-bit numbers make every coordinate: the first
scatters the shingles, the second ranks them after a circular shift by the
coordinate's number.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_128_digest

from strata.llm.words import WordTable, folded_words, hashes, mixed, ngram_hashes

# Shingles ranked at once for all coordinates; keeps a long text's working set small.
BLOCK = 2048


def shingle_set(text: str | None, size: int, table: WordTable) -> np.ndarray:
    """The distinct shingles of ``size`` folded words as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = hashes(folded_words(text), table)
    if len(words) == 0:
        return words
    return np.unique(ngram_hashes(words, min(size, len(words))) + np.uint64(min(size, len(words))))


def _ranked(values: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers; changes ``values`` in place."""
    values ^= values >> np.uint32(16)
    values *= np.uint32(0x7FEB352D)
    values ^= values >> np.uint32(15)
    values *= np.uint32(0x846CA68B)
    values ^= values >> np.uint32(16)
    return values


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The least rank of the scattered shingles under each of the circular shifts."""
    scattered = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(scattered), BLOCK):
        ranks = _ranked(scattered[None, start : start + BLOCK] + shifts)
        np.minimum(least, ranks.min(axis=1), out=least)
    return least


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit key for each band of ``rows`` coordinates."""
    parts = coordinates.astype(np.uint64).reshape(-1, rows)
    key = np.arange(len(parts), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(rows):
            key = mixed(key + parts[:, k] + np.uint64(0x9E3779B97F4A7C15))
    return key.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return xxh3_128_digest(shingles.tobytes())

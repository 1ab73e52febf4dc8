"""Words, word hashes and n-gram hashes of texts, for code that runs inside Spark tasks.

A word is a maximal run of bytes other than ASCII white space (space, tab,
newline, vertical tab, form feed, carriage return). Lower-casing touches A-Z
only. Both rules are those of Python's ``bytes.split`` and ``bytes.lower``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Entries a task keeps in a word table before it starts afresh, and the longest word it keeps:
# at most some 40 MB for each table.
REMEMBERED_WORDS = 200_000
LONGEST_WORD = 64


class WordTable(dict):
    """A dict from word to value that computes missing values and stays bounded."""

    def __init__(self, compute, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_table() -> WordTable:
    """Word to its 64-bit hash."""
    return WordTable(xxh3_64_intdigest)


def hashes(words: list[bytes], table: WordTable) -> np.ndarray:
    """The 64-bit hashes of words, in order."""
    return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        x = values ^ (values >> np.uint64(32))
        x = x * np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        x = x * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for each window of n words; empty when there are fewer words."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = word_hashes[:count]
    with np.errstate(over="ignore"):
        for k in range(1, n):
            out = mixed(out + np.uint64(k)) + word_hashes[k : k + count]
    return mixed(out)


def slices(batches: Iterator[pa.RecordBatch], column: str, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that a task turns few texts at a time into Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)

"""Line-first cleaning: judge each line, drop those that fail, then judge what is left of the text.

A line fails if it is noise by its punctuation, a piece of navigation, or
boilerplate. A text is kept if it has enough words, does not mostly repeat
itself, and loses no more than half of its words with the failing lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import WordTable, hash_table, hashes, ngram_hashes, slices, words_of
from strata.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words
MOST_LOST = 50  # percent of words
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Words that end in symbols or in several exclamation or question marks.
NOISE = regex.compile(r"[#*$%&|<>{}~^=\\][.,]?(?=\s|$)|[!?]{2,}(?=\s|$)")
SEPARATORS = regex.compile(r"(?:^|\s)[|>»›·•/](?=\s|$)")
# Looked for in lower-case lines.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|uses? cookies|enable javascript"
    r"|subscribe to our|sign up for|click here|share this|lorem ipsum"
)
MARKS_IN_NOISE = 0.2  # noise marks per word
MENU_ENTRY = 20  # words for each separator, at most, in a line of navigation
NOTICE_PART = 60  # words for each boilerplate phrase, at most, in a line of boilerplate


def failed_rule(line: str) -> str | None:
    """The rule that a line with words breaks: punctuation, navigation or boilerplate.

    Marks, separators and phrases count against the words of the line, so lines of all lengths are judged alike.
    """
    count = len(line.split())
    separators = len(SEPARATORS.findall(line))
    if separators >= 2 and count <= MENU_ENTRY * separators:
        return "navigation"
    if len(NOISE.findall(line)) > MARKS_IN_NOISE * count:
        return "punctuation"
    if count <= NOTICE_PART * len(BOILERPLATE.findall(line.lower())):
        return "boilerplate"
    return None


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """How many words lie in a window of three words that the text has at least twice."""
    grams = ngram_hashes(words, window)
    if len(grams) < 2:
        return 0
    _, inverse, counts = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[starts + k] = True
    return int(covered.sum())


@dataclass
class CleanedText:
    """What cleaning finds in a text, and the text without its failing lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lost_words: int
    base_failed: bool
    kept: bool
    cleaned: str


def clean_text(text: str | None, table: WordTable) -> CleanedText:
    """Clean one whole text; a null text is an empty one, and an empty one is not kept."""
    text = text or ""
    words = hashes(words_of(text), table)
    seen: set[str] = set()
    repeats = lost = 0
    stay = []
    for line in text.split("\n"):
        if not line.strip(SPACE):
            stay.append(line)
            continue
        repeats += line in seen
        seen.add(line)
        if failed_rule(line):
            lost += len(words_of(line))
        else:
            stay.append(line)
    inside = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * inside > MOST_REPEATED * len(words)
    return CleanedText(
        n_words=len(words),
        word_chars=len(text) - sum(map(text.count, SPACE)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=repeats,
        n_repeat_words=inside,
        n_lost_words=lost,
        base_failed=failed,
        kept=not failed and 100 * lost <= MOST_LOST * len(words),
        cleaned="\n".join(stay),
    )


COLUMNS = {name: pa.int64() for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"
)} | {"base_failed": pa.bool_(), "kept": pa.bool_(), "cleaned": pa.string()}


def _cleaned_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = hash_table()
    for batch in slices(batches, "text"):
        rows = [astuple(clean_text(t, table)) for t in batch.column("text").to_pylist()]
        columns = list(zip(*rows)) or [[]] * len(COLUMNS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, COLUMNS.values()))], names=["id", *COLUMNS]
        )


def cleaned_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each row of ``docs``: its id, the fields of ``CleanedText``, and the text left by the line rules."""
    kinds = {pa.int64(): "long", pa.bool_(): "boolean", pa.string(): "string"}
    schema = f"id {dict(docs.dtypes)[id_col]}, " + ", ".join(f"{n} {kinds[k]}" for n, k in COLUMNS.items())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_cleaned_rows, schema).withColumnRenamed("id", id_col)


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether line-first cleaning keeps it."""
    return cleaned_texts(read_table(spark, root, "documents"), "doc_id", "text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

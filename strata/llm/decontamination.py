"""Documents that hold benchmark items, also edited or paraphrased ones.

A document and an item are aligned if they share a seed: a run of three words
that few documents hold. An item whose runs are mostly common ones, be it for
its wording or because many documents hold the item itself, has all its runs
as seeds. Pairs are aligned word by word by the method of Smith and Waterman:
a match counts 1, a changed, added or missing word -1. The score is the best
alignment over the item's length, so a whole copy scores 1 and a copy with one
word in five changed about 0.6. A copy without any seed is not found; unless
the item is very short, it reaches half the item's length only if words are
added or changed after about every second one, or if only common runs are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.members import PLACES, member_bits, split_by_members
from strata.llm.words import WordTable, folded_words, hashes, ngram_hashes, slices
from strata.session import cut_lineage
from strata.sources.tables import read_table

SEED_WORDS = 3
LEAST_SCORE = 0.5
# A run of words is common if more than this share of all documents holds it.
COMMON_SHARE = 0.001
MARKS = b".,;:!?\"'()[]"


def bare_words(text: str | None, table: WordTable) -> np.ndarray:
    """Hashes of a text's words, lower-cased and without the marks around them."""
    return hashes(folded_words(text), table)


def bare_table() -> WordTable:
    return WordTable(lambda word: xxh3_64_intdigest(word.strip(MARKS) or word))


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """The score of the best local alignment of an item in a passage, and the place in the passage where it ends."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        following = np.maximum(row - 1, 0)
        np.maximum(following[1:], row[:-1] + np.where(passage == word, 1, -1), out=following[1:])
        # A word added in the passage costs 1, so a cell may take any earlier cell's score less the distance.
        row = np.maximum.accumulate(following + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _shared_runs(bits: np.ndarray):
    """id, run and its first and last place, for each distinct run of words that an item may have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bare_table()
        held = np.frombuffer(bits.value, np.uint8)
        for batch in slices(batches, "text"):
            ids, runs, lows, highs = [], [], [], []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                grams = ngram_hashes(bare_words(text, table), SEED_WORDS)
                place = grams & np.uint64(PLACES - 1)
                at = np.flatnonzero((held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
                if len(at):
                    found, first, inverse = np.unique(grams[at], return_index=True, return_inverse=True)
                    last = np.zeros(len(found), np.int64)
                    np.maximum.at(last, inverse, at)
                    ids += [id_] * len(found)
                    runs.append(found.view(np.int64))
                    lows.append(at[first])
                    highs.append(last)
            joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (runs, lows, highs)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, joined)], names=["id", "run", "low", "high"])

    return run


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = bare_table()
    for batch in slices(batches, "item_text"):
        found = [np.unique(ngram_hashes(bare_words(t, table), SEED_WORDS)).view(np.int64) for t in batch.column("item_text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item"), batch.column("item_text"), pa.array(found, pa.list_(pa.int64()))], names=["item", "item_text", "runs"]
        )


def _alignments(least_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bare_table()
        for batch in slices(batches, "text", 64):
            rows = []
            for x in batch.to_pylist():
                item = bare_words(x["item_text"], table)
                start = max(0, x["low"] - 2 * len(item))
                passage = bare_words(x["text"], table)[start : x["high"] + SEED_WORDS + 2 * len(item)]
                # No alignment scores more than the item's words that the passage holds.
                if np.isin(item, passage).sum() < least_score * len(item):
                    continue
                score, end = align(passage, item)
                if score >= least_score * len(item):
                    # Read backwards from its end, the same alignment ends at its first word.
                    _, length = align(passage[:end][::-1], item[::-1])
                    rows.append((x["id"], x["item"], score / len(item), start + end - length, start + end))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "item", "score", "first_word", "end_word"]
            )

    return run


def seed_runs(shared: DataFrame, runs: DataFrame, documents: int) -> DataFrame:
    """The rows of ``runs`` (item, version, run) that lead to an alignment.

    ``shared`` has a row for each document and run. Rareness is measured
    against the number of documents; copies of an item make its runs neither
    rarer nor commoner than each other. Common runs are passed over if at
    least half of the item's runs, of those that documents hold, are rare.
    """
    held = shared.groupBy("run").agg((F.count(F.lit(1)) <= COMMON_SHARE * documents).cast("int").alias("_rare"))
    marked = runs.join(held, "run")
    shares = marked.groupBy("item", "version").agg(F.avg("_rare").alias("_share"))
    return marked.join(shares, ["item", "version"]).where((F.col("_rare") == 1) | (F.col("_share") < 0.5)).select("item", "version", "run")


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", least_score: float = LEAST_SCORE,
) -> DataFrame:
    """id, item, score, first_word and end_word of each benchmark item found in a document.

    The words from ``first_word`` up to ``end_word`` of the document (from 0)
    are the passage that matches best. Items of fewer than three words are
    found nowhere, null and blank texts hold nothing, and rows without an id
    are passed over. Repeated rows of either table give repeated results only
    for documents.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("item_text")).distinct()
    wanted = cut_lineage(wanted.mapInArrow(_item_runs, "item long, item_text string, runs array<long>"), "items")
    runs = wanted.select("item", F.xxhash64("item_text").alias("version"), F.explode("runs").alias("run"))
    bits = docs.sparkSession.sparkContext.broadcast(member_bits(runs.select("run"), F.col("run")))
    shared = cut_lineage(texts.mapInArrow(_shared_runs(bits), "id long, run long, low long, high long"), "shared-runs")
    pairs = cut_lineage(
        shared.join(seed_runs(shared, runs, texts.count()), "run").groupBy("id", "item", "version").agg(F.min("low").alias("low"), F.max("high").alias("high")),
        "candidates",
    )
    candidates, _ = split_by_members(texts, "id", pairs, "id")
    return (
        pairs.join(wanted.select("item", F.xxhash64("item_text").alias("version"), "item_text"), ["item", "version"])
        .join(candidates.distinct(), "id")
        .select("id", "item", "item_text", "low", "high", "text")
        .mapInArrow(_alignments(least_score), "id long, item long, score double, first_word long, end_word long")
    )


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged; rows without an id stay."""
    found = cut_lineage(benchmark_leaks(docs, items, id_col, text_col, **rules).select(F.col("id").alias("_leak")).distinct(), "leaks")
    suspects, clean = split_by_members(docs, id_col, found, "_leak")
    return suspects.join(found, F.col(id_col) == F.col("_leak"), "left_anti").unionByName(clean)


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, with its alignment score and where it lies."""
    leaks = benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return leaks.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "score", "first_word", "end_word")

"""Drawing documents whose word frequencies are like those of a target text collection.

Runs of consecutive words are hashed into buckets. A bucket's gain is the log
ratio of its frequencies in the target and in the corpus, and a document's
weight is the mean gain of its runs. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, the likelier the
more their words are like the target's.

Within a batch of texts, each distinct run is interned once in an
open-addressed table of NumPy arrays, so checksums are taken of distinct runs
only, and counts and gains move by array operations.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.words import slices
from strata.session import cut_lineage
from strata.sources.tables import read_table

# The longest run of words that counts as a feature.
LONGEST_RUN = 1
BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_SPELLING = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass
class Runs:
    """The runs of words of several texts: spans of ``letters``, and how many each text has."""

    letters: bytes
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    words_per_text: np.ndarray


def runs_of(texts: list[str | None], longest: int = LONGEST_RUN) -> Runs:
    """All runs of 1 to ``longest`` consecutive words of each text, repeats included; none for a null text."""
    words = [(t or "").encode().translate(_SPELLING).split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    letters = b" ".join(b" ".join(x) for x in words if x)
    breaks = np.flatnonzero(np.frombuffer(letters, np.uint8) == 32)
    starts = np.concatenate([[0], breaks + 1])[: counts.sum()]
    ends = np.concatenate([breaks, [len(letters)]])[: counts.sum()]
    text = np.repeat(np.arange(len(texts)), counts)
    spans, owners = [], []
    for n in range(1, longest + 1):
        whole = text[: len(text) - n + 1] == text[n - 1 :]
        spans.append((starts[: len(whole)][whole], ends[n - 1 :][whole]))
        owners.append(text[: len(whole)][whole])
    order = np.argsort(np.concatenate(owners), kind="stable")
    first, last = (np.concatenate(x)[order] for x in zip(*spans))
    return Runs(letters, first, last, np.bincount(np.concatenate(owners), minlength=len(texts)), counts)


class InternTable:
    """An open-addressed table of the distinct runs of one batch.

    ``slots`` gives each run's slot. ``buckets`` and ``counts`` belong to the
    slots. Two runs share a slot only if all their bytes are equal; a run whose
    slot is taken by another moves on to the next one.
    """

    def __init__(self, runs: Runs, buckets: int, keys: np.ndarray | None = None):
        total = len(runs.starts)
        size = 1 << max(4, (2 * total).bit_length())
        spans = zip(runs.starts.tolist(), runs.ends.tolist())
        if keys is None:
            keys = np.fromiter((xxh64_intdigest(runs.letters[a:b]) for a, b in spans), np.uint64, total)
        self.owner = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        letters = np.frombuffer(runs.letters, np.uint8)
        open_runs = np.arange(total)
        while len(open_runs):
            at = self.slots[open_runs]
            free = self.owner[at] < 0
            self.owner[at[free]] = open_runs[free]
            owner = self.owner[at]
            same = keys[open_runs] == keys[owner]
            same[same] = self._equal(runs, letters, open_runs[same], owner[same])
            open_runs = open_runs[~same]
            self.slots[open_runs] = (self.slots[open_runs] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        taken = np.flatnonzero(self.owner >= 0)
        spans = zip(runs.starts[self.owner[taken]].tolist(), runs.ends[self.owner[taken]].tolist())
        self.buckets[taken] = [zlib.crc32(runs.letters[a:b]) % buckets for a, b in spans]

    @staticmethod
    def _equal(runs: Runs, letters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether runs ``a`` and ``b`` are equal byte by byte."""
        length = runs.ends[a] - runs.starts[a]
        equal = length == runs.ends[b] - runs.starts[b]
        todo = np.flatnonzero(equal & (a != b))
        size = length[todo]
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        differ = letters[np.repeat(runs.starts[a[todo]], size) + step] != letters[np.repeat(runs.starts[b[todo]], size) + step]
        equal[np.repeat(todo, size)[differ]] = False
        return equal


def bucket_counts(texts: DataFrame, text_col: str, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            table = InternTable(runs_of(batch.column("text").to_pylist(), longest), buckets)
            np.add.at(total, table.buckets, table.counts)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = texts.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket at most
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's frequencies in target and corpus, one added to each count."""
    s_all, t_all, size = int(corpus.sum()), int(target.sum()), len(corpus)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)))) for s, t in pairs], np.int64)


def noise(seed: int, id_: int) -> int:
    """Thousandths of a Gumbel draw that follows from the seed and the id."""
    h = int(sha256(f"{seed}:{id_}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _weights(gains: np.ndarray, longest: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs = runs_of(batch.column("text").to_pylist(), longest)
            table = InternTable(runs, len(gains))
            each = np.concatenate([[0], np.cumsum(gains[table.buckets][table.slots])])
            ends = np.cumsum(runs.per_text)
            weight = (each[ends] - each[ends - runs.per_text]) // np.maximum(runs.per_text, 1)
            ids = batch.column("id").to_pylist()
            score = [None if i is None else w + noise(seed, i) for i, w in zip(ids, weight.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (ids, runs.words_per_text, runs.per_text, weight, score)],
                names=["id", "n_words", "n_features", "weight", "score"],
            )

    return run


def resampled(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """id, n_words, n_features, weight, score and rank of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred (rounded down) are drawn: those with the highest scores, ties to
    the smaller id. ``rank`` counts them from 1 and is null for all others. A
    null or blank text has no features and weight 0. A row without an id has
    no score and isn't drawn; rows that repeat an id are ranked one by one.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_words long, n_features long, weight long, score long"
    scored = cut_lineage(rows.mapInArrow(_weights(gains, longest, seed), schema), "weights")
    return scored.join(_starts(scored, percent, least_words), _fits(least_words) & (F.col("score") == F.col("_score")), "left").transform(_ranked)


def _fits(least_words: int):
    return (F.col("n_words") >= least_words) & F.col("score").isNotNull()


def _starts(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """How many documents score higher than each score, for the scores that are drawn.

    Scores are whole thousandths of sums of logarithms, so there are some tens
    of thousands of distinct ones, however many documents there are.
    """
    counts = sorted(scored.where(_fits(least_words)).groupBy("score").count().collect(), reverse=True)
    left = sum(n for _, n in counts) * percent // 100
    rows, higher = [], 0
    for score, n in counts:
        if higher >= left:
            break
        rows.append((score, higher, left))
        higher += n
    return F.broadcast(scored.sparkSession.createDataFrame(rows, "_score long, _higher long, _drawn long"))


def _ranked(rows: DataFrame) -> DataFrame:
    """Number the rows of each drawn score by id; a score holds a small share of all rows."""
    drawn, others = rows.where(F.col("_score").isNotNull()), rows.where(F.col("_score").isNull())
    place = F.col("_higher") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = drawn.withColumn("rank", F.when(place <= F.col("_drawn"), place))
    return ranked.unionByName(others.withColumn("rank", F.lit(None).cast("long"))).drop("_score", "_higher", "_drawn")


def document_target_draw(spark: SparkSession, root: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw a tenth of the longer ones."""
    drawn = resampled(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")

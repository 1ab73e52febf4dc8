"""Lines repeated across documents, kept in one document only.

A line is known by a hash of its folded text. Documents are taken in batches,
those with the largest ids first. The hashes that earlier batches kept lie in
sorted runs: a batch is merge-anti-joined with the runs, so only lines that no
run holds are kept, and these become a run of their own. When a level has
gathered several runs, they are merged into one run of the next level, so a
batch meets few runs however many came before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from strata.llm.members import split_by_members
from strata.llm.words import slices
from strata.session import cut_lineage, drop_lineage
from strata.sources.tables import read_table

BATCHES = 8
RUNS_PER_LEVEL = 3


class LineRuns:
    """Keys kept so far, in levels of runs sorted by key."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        """All runs, the newest first."""
        return [run for level in self.levels for run in reversed(level)]

    def add(self, batch: DataFrame) -> DataFrame:
        """Add the rows of ``batch`` (one for each key) whose key no run holds, and return them."""
        for run in self.runs():
            batch = batch.join(run.select("key"), "key", "left_anti")
        run = self._sorted(batch)
        self._put(run, 0)
        return run

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.repartition("key").sortWithinPartitions("key"), "line-run")

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.runs_per_level:
            merged, old = self._sorted(reduce(DataFrame.unionByName, self.levels[level])), self.levels[level]
            self.levels[level] = []
            for run in old:
                drop_lineage(run)
            self._put(merged, level + 1)


def _line_keys(least_chars: int):
    """id, key and line numbers of each distinct line that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, keys, places = [], [], []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate((text or "").encode("utf-8", "surrogatepass").split(b"\n")):
                    line = line.strip().lower()
                    if len(line) >= least_chars and (line.isascii() or len(line.decode("utf-8", "surrogatepass")) >= least_chars):
                        found.setdefault(xxh3_128_digest(line), []).append(place)
                ids += [id_] * len(found)
                keys += found
                places += found.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
                names=["id", "key", "places"],
            )

    return run


def repeated_lines(
    docs: DataFrame, id_col: str, text_col: str, least_chars: int = 40, least_docs: int = 5, batches: int = BATCHES
) -> DataFrame:
    """id and the numbers (from 0) of the lines each document loses.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased. Keys of at least ``least_chars`` characters found in at
    least ``least_docs`` documents keep their lines only in the document with
    the largest id among them. Documents without an id lose nothing and don't
    count; rows that repeat an id each count and share one fate.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lines = cut_lineage(texts.mapInArrow(_line_keys(least_chars), "id long, key binary, places array<int>"), "lines")
    frequent = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_docs).select("key")
    repeats = cut_lineage(lines.join(frequent, "key"), "repeated-lines")
    edges = repeats.approxQuantile("id", [k / batches for k in range(1, batches)], 0.01)
    runs, high = LineRuns(), None
    for low in [*sorted({int(x) for x in edges}, reverse=True), None]:
        batch = repeats
        if low is not None:
            batch = batch.where(F.col("id") >= low)
        if high is not None:
            batch = batch.where(F.col("id") < high)
        runs.add(batch.groupBy("key").agg(F.max("id").alias("keeper")))
        high = low
    kept = reduce(DataFrame.unionByName, runs.runs())
    return (
        repeats.join(kept, "key").where(F.col("id") != F.col("keeper"))
        .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    )


def without_repeated_lines(docs: DataFrame, id_col: str, text_col: str, dropped_col: str = "n_dropped", **rules) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and the number of lines each row lost.

    A document that loses every line keeps its row with an empty text; null
    texts stay null. All other columns stay as they were.
    """
    lost = cut_lineage(repeated_lines(docs, id_col, text_col, **rules), "lost-lines").select(
        F.col("id").alias("_lost_id"), F.col("places").alias("_places")
    )
    touched, others = split_by_members(docs, id_col, lost, "_lost_id")
    kept = F.filter(F.split(text_col, "\n", -1), lambda _, place: ~F.array_contains("_places", place))
    # What documents lose grows with the corpus, so it is never broadcast, however small it is here.
    cut = touched.join(lost.hint("merge"), F.col(id_col) == F.col("_lost_id"), "left").withColumns({
        text_col: F.when(F.col("_places").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")),
        dropped_col: F.coalesce(F.size("_places"), F.lit(0)).cast("long"),
    })
    return cut.drop("_lost_id", "_places").unionByName(others.withColumn(dropped_col, F.lit(0).cast("long")))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses to later documents, and a checksum of what stays."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    counted = docs.withColumn("n_lines", (breaks + 1).cast("long"))
    return without_repeated_lines(counted, "doc_id", "text").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )

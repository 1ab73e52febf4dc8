"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

Texts with one and the same shingle set are joined by the set's key first, so
only one text of each set goes on. Texts that share a signature band are
linked to the band's first text, which gives coarse clusters without listing
pairs; inside the clusters every link is then decided on the full shingle
sets. With 25 bands of 4 coordinates a pair at a similarity of 0.8 shares a
band in all but 2 of a million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.members import split_by_members
from strata.llm.minhash import band_keys, set_key, shingle_set, signature
from strata.llm.words import hash_table, slices
from strata.operators.graph import connected_components
from strata.session import cut_lineage
from strata.sources.tables import read_table

BAND_ROWS = 4
BANDS = 25
# Texts compared within one task; a larger cluster is compared block against block.
BLOCK = 1500


def _signatures(shingle_words: int, with_bands: bool = True):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = hash_table()
        for batch in slices(batches, "text"):
            sizes, keys, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, shingle_words, table)
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
                bands.append(
                    band_keys(signature(shingles, BANDS * BAND_ROWS), BAND_ROWS) if len(shingles) else None
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "bands"],
            )

    return run


def component_links(sets: list[np.ndarray], share: float) -> list[tuple[int, int]]:
    """Links (first member, other member) of the components that similar sets form.

    Two sets are linked if ``intersection >= share * union``. Searches outwards
    from each set through those not reached yet, counting shared elements in
    an index from element to sets; the index is rebuilt as sets are reached.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    open_sets = np.ones(len(sets), bool)
    index = _index(codes, owners, open_sets)
    indexed, left = len(sets), len(sets)
    links = []
    for first in range(len(sets)):
        if not open_sets[first]:
            continue
        open_sets[first] = False
        left -= 1
        queue = [first]
        while queue and left:
            if left < indexed // 2:
                index, indexed = _index(codes, owners, open_sets), left
            at = queue.pop()
            lows, highs, members = index
            mine = codes[starts[at] : starts[at + 1]]
            runs = [members[a:b] for a, b in zip(lows[mine].tolist(), highs[mine].tolist()) if a < b]
            if not runs:
                continue
            shared = np.bincount(np.concatenate(runs), minlength=len(sets))
            # Whole numbers on both sides, so that the boundary itself is a link.
            near = open_sets & (shared * 1000 >= round(share * 1000) * (sizes + sizes[at] - shared))
            found = np.flatnonzero(near).tolist()
            open_sets[near] = False
            left -= len(found)
            queue += found
            links += [(first, x) for x in found]
    return links


def _index(codes: np.ndarray, owners: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each element code, where its sets begin and end in the list of members."""
    kept = keep[owners]
    own_codes, members = codes[kept], owners[kept]
    order = np.argsort(own_codes, kind="stable")
    counts = np.bincount(own_codes, minlength=int(codes.max()) + 1)
    ends = np.cumsum(counts)
    return ends - counts, ends, members[order]


def _cluster_links(shingle_words: int, share: float):
    """Links within each run of rows with the same cluster and blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = hash_table()
        key, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = component_links(sets, share) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[k] for k, _ in found], pa.int64()), pa.array([ids[k] for _, k in found], pa.int64())],
                names=["src", "dst"],
            )

        for batch in slices(batches, "text"):
            for *here, id_, text in zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high", "id", "text"))):
                if here != key:
                    yield links()
                    key, ids, sets = here, [], []
                ids.append(id_)
                sets.append(shingle_set(text, shingle_words, table))
        yield links()

    return run


def near_duplicates(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """id, n_shingles, component_id and kept for each row of ``docs``.

    Texts are linked if the Jaccard similarity of their sets of word shingles
    (A-Z lower-cased) is at least ``similarity``; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the row that has it.
    Null and blank texts have no shingles and are linked with nothing. Rows
    with a null id have a null component and are kept; repeated rows share
    their component. Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, set_key binary, bands array<long>"
    signed = cut_lineage(texts.mapInArrow(_signatures(shingle_words), schema), "signatures")
    firsts = (
        signed.where(F.col("set_key").isNotNull() & F.col("id").isNotNull())
        .groupBy("set_key").agg(F.min("id").alias("first"), F.min("bands").alias("bands"))
    )
    banded = firsts.select("first", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first").alias("src"), F.count(F.lit(1)).alias("n")).where("n > 1")
    coarse = connected_components(
        banded.join(hubs, "band").where(F.col("src") != F.col("first")).select("src", F.col("first").alias("dst"))
    )
    exact = connected_components(_exact_links(texts, coarse, shingle_words, similarity))
    component = F.coalesce("component", "first", "id")
    return (
        signed.select("id", "n_shingles", "set_key")
        .join(firsts.select("set_key", "first"), "set_key", "left")
        .join(exact.withColumnRenamed("node", "first"), "first", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, id_col: str, text_col: str, **rules) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were.

    Rows without an id stay, and rows that repeat a kept id stay too.
    """
    groups = near_duplicates(docs, id_col, text_col, **rules)
    gone = cut_lineage(groups.where(~F.col("kept")).select(F.col(id_col).alias("_gone")).distinct(), "near-copies")
    suspects, others = split_by_members(docs, id_col, gone, "_gone")
    return suspects.join(gone, F.col(id_col) == F.col("_gone"), "left_anti").unionByName(others)


def _exact_links(texts: DataFrame, coarse: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Links between the texts of each coarse cluster, decided on their full shingle sets.

    A cluster of more than ``BLOCK`` texts is dealt into blocks, and each pair
    of blocks is compared in a task of its own.
    """
    blocks = coarse.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = coarse.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    others = F.when(F.col("blocks") == 1, F.array("block")).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("block"))
    )
    placed = dealt.withColumn("other", F.explode(others)).select(
        F.col("node").alias("id"),
        "component",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    keys = ["component", "low", "high"]
    clustered, _ = split_by_members(texts, "id", coarse, "node")
    return (
        placed.join(clustered, "id")
        .select(*keys, "id", "text")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_cluster_links(shingle_words, similarity), "src long, dst long")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), "doc_id", "text", shingle_words=2)

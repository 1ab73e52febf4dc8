"""Shards of near-equal size that keep documents with like metadata together.

A K-d tree over the documents' metadata: the widest dimension of a node is
split at its weighted median, again and again, until each leaf has one
shard's share of the bytes. Medians are found by refining histograms that
Spark sums over all rows; the driver holds one line for each tree node.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from strata.llm.numbering import numbered
from strata.session import cut_lineage
from strata.sources.tables import read_table

BINS = 1024
# A cut may miss its node's weighted median by this share of one shard's bytes.
TOLERANCE = 1e-3
SPREAD = 2**31

NODES = T.StructType([
    T.StructField("node", T.IntegerType(), False),
    T.StructField("dim", T.IntegerType(), False),
    T.StructField("low", T.LongType(), False),
    T.StructField("width", T.LongType(), False),
    T.StructField("goal", T.DoubleType(), False),
])


def _coordinates(rows: DataFrame, id_col: str, dimensions: list[str]) -> list[Column]:
    """Each dimension as a place from 0 to 2^62: 31 bits of the value, then 31 bits that part equal values.

    Numbers lie in proportion between the least and the greatest, other
    values by their hash, nulls at 0.
    """
    kinds = dict(rows.dtypes)
    numbers = [d for d in dimensions if kinds[d] in ("tinyint", "smallint", "int", "bigint", "float", "double")]
    ends = rows.agg(
        F.lit(0).alias("none"),
        *[f(F.col(d).cast("double")).alias(f"{k}_{d}") for d in numbers for k, f in (("least", F.min), ("most", F.max))],
    ).first()
    out = []
    for k, d in enumerate(dimensions):
        if d in numbers:
            least = ends[f"least_{d}"] or 0.0
            span = ((ends[f"most_{d}"] or 0.0) - least) or 1.0
            share = (F.col(d).cast("double") - least) / span
            value = F.when(F.isnan(share), 0).otherwise(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (SPREAD - 1))
        else:
            value = F.pmod(F.xxhash64(d), F.lit(SPREAD))
        tie = F.pmod(F.xxhash64(id_col, F.lit(k)), F.lit(SPREAD))
        out.append((F.coalesce(value.cast("long"), F.lit(0)) * SPREAD + tie).alias(f"c{k}"))
    return out


def kd_tree_shards(
    rows: DataFrame,
    id_col: str,
    size_col: str,
    dimensions: list[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add ``shard``, from 0: leaves of a K-d tree with near-equal sums of ``size_col``.

    Give the number of shards, or the bytes a shard should have. Rows with
    equal metadata are parted by a hash of ``id_col``, so a value that a
    third of all rows share is split like any other. Rows equal in the id too
    stay together. Null sizes count as 0; an empty table gives an empty one. A
    column ``shard`` of ``rows`` is replaced; all others stay, whatever their names.
    """
    size, at = F.coalesce(F.col(size_col), F.lit(0)).cast("double"), F.struct(*_coordinates(rows, id_col, dimensions))
    placed = cut_lineage(
        rows.select(F.struct("*").alias("_row"), size.alias("_size"), at.alias("_at"), F.lit(0).alias("_node")), "kd-rows"
    )
    weight = F.col("_size")
    total = placed.agg(F.sum(weight)).first()[0] or 0.0
    count = shards or max(1, math.ceil(total / target_bytes))
    slack = TOLERANCE * total / count
    dims = range(len(dimensions))
    todo = {0: count} if count > 1 else {}
    while todo:
        # One row per open node: its bytes and its extent along each dimension.
        extents = placed.where(F.col("_node").isin(*todo) if len(todo) < 100 else F.lit(True)).groupBy("_node").agg(
            F.sum(weight).alias("bytes"),
            *[f(f"_at.c{k}").alias(f"{n}{k}") for k in dims for n, f in (("low", F.min), ("high", F.max))],
        ).collect()
        search = {}
        for x in extents:
            if x["_node"] in todo:
                widest = max(dims, key=lambda k, x=x: x[f"high{k}"] - x[f"low{k}"])
                leaves = todo[x["_node"]]
                span = x[f"high{widest}"] - x[f"low{widest}"] + 1
                search[x["_node"]] = [widest, x[f"low{widest}"], -(-span // BINS), x["bytes"] * (leaves // 2) / leaves]
        cuts = _weighted_cuts(placed, weight, search, slack)
        placed = _descend(placed, {n: (search[n][0], cut, n + todo[n] // 2) for n, cut in cuts.items()})
        halves = {}
        for node, leaves in todo.items():
            halves[node], halves[node + leaves // 2] = leaves // 2, leaves - leaves // 2
        todo = {node: leaves for node, leaves in halves.items() if leaves > 1}
    kept = [F.col("_row").getField(c).alias(c) for c in rows.columns if c != "shard"]
    return placed.select(*kept, F.col("_node").alias("shard"))


def _dimension(index: Column) -> Column:
    return F.element_at(F.array("_at.*"), index + 1)


def _weighted_cuts(placed: DataFrame, weight: Column, search: dict[int, list], slack: float) -> dict[int, int]:
    """node -> the place that has about ``goal`` bytes before it, from histograms refined around it."""
    cuts: dict[int, int] = {}
    search = dict(search)
    spark = placed.sparkSession
    while search:
        # A line for each open tree node, so no more than there are shards.
        nodes = spark.createDataFrame([(n, *x) for n, x in search.items()], NODES)
        bins = (
            placed.join(F.broadcast(nodes), F.col("_node") == F.col("node"))
            .withColumn("bin", F.floor((_dimension(F.col("dim")) - F.col("low")) / F.col("width")))
            .where(F.col("bin").between(0, BINS - 1))
            .groupBy("node", "bin").agg(F.sum(weight).alias("bytes"), F.first("goal").alias("goal"))
        )
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        found = (
            bins.withColumn("upto", upto)
            .groupBy("node")
            .agg(
                F.min_by(F.struct("bin", "bytes", "upto"), F.when(F.col("upto") >= F.col("goal"), F.col("bin"))).alias("hit"),
            )
            .collect()
        )
        hits = {x["node"]: x["hit"] for x in found}
        for node in list(search):
            dim, low, width, goal = search.pop(node)
            hit = hits.get(node)
            if hit is None or hit["bin"] is None:
                cuts[node] = low + width * BINS
                continue
            start = low + hit["bin"] * width
            before = hit["upto"] - hit["bytes"]
            if hit["bytes"] <= slack or width == 1:
                cuts[node] = start + width if hit["upto"] - goal < goal - before else start
            else:
                search[node] = [dim, start, -(-width // BINS), goal - before]
    return cuts


def _descend(placed: DataFrame, cuts: dict[int, tuple[int, int, int]]) -> DataFrame:
    """Send the rows at or beyond their node's cut to its second half."""
    schema = "node int, dim int, cut long, second int"
    nodes = placed.sparkSession.createDataFrame([(n, *x) for n, x in cuts.items()], schema)
    beyond = _dimension(F.col("dim")) >= F.col("cut")
    return (
        placed.join(F.broadcast(nodes), F.col("_node") == F.col("node"), "left")
        .withColumn("_node", F.when(beyond, F.col("second")).otherwise(F.col("_node")))
        .drop("node", "dim", "cut", "second")
    )


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Deal all documents into shards of near-equal bytes by source, language and length.

    One row per document: its UTF-8 bytes plus 1, the CRC-32 of its text, its
    shard and its gapless place there. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
        "lang",
        "n_chars",
    )
    dealt = kd_tree_shards(rows, "doc_id", "size", ["source", "lang", "n_chars"], shards=shards)
    return numbered(dealt, ["shard"], ["doc_id"], "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Approximate distinct counts and quantiles with stated error bounds.

``approx_count_distinct`` is HyperLogLog++; with ``rsd=0.01`` its standard
error is about 1%, so the 5% bound sits five standard errors out, and small
counts are near exact. ``percentile_approx`` with accuracy 10,000 keeps the
rank error under n/10,000, far inside the 0.01·n bound. Both aggregate
partially before the shuffle and keep a fixed-size sketch per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.history import integer_id_elements

ACCURACY = 10_000


def approx_distinct_entities(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """source, approx_entities: estimated distinct integer entity ids per source, 0 for one without any."""
    rows = integer_id_elements(docs).select("source", "id")
    sources = docs.select("source", F.lit(None).cast("long").alias("id")).distinct()
    return rows.unionByName(sources).groupBy("source").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_entities")
    )


def quantile_rows(
    df: DataFrame, col: str, qs: Sequence[float], group: list[str], value_name: str
) -> DataFrame:
    """One row per group and q: the approximate q-quantile of ``col``."""
    agg = F.percentile_approx(col, list(qs), ACCURACY).alias("_v")
    g = df.groupBy(*group).agg(agg) if group else df.agg(agg)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return g.select(
        *group,
        F.posexplode(qarr).alias("_i", "q"),
        "_v",
    ).select(*group, "q", F.col("_v")[F.col("_i")].cast("long").alias(value_name))


def children_quantiles(stats: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """q, value: approximate quantiles of total_children over all entities."""
    return quantile_rows(stats, "total_children", qs, [], "value")


def page_size_quantiles(docs: DataFrame, qs: Sequence[float] = (0.5, 0.95)) -> DataFrame:
    """source, q, payload_bytes: approximate quantiles of distinct page sizes per source."""
    pages = docs.select(
        "snapshot_id", "part_no", "source", F.octet_length("payload").cast("long").alias("payload_bytes")
    ).dropDuplicates(["snapshot_id", "part_no"])
    return quantile_rows(pages, "payload_bytes", qs, ["source"], "payload_bytes")

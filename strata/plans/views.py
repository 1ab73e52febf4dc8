"""Publishing the gold layer: named views, and materialised gold tables."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import gold, reports
from strata.session import warehouse_root
from strata.sources.tables import VersionedTables, read_table

GOLD_VIEWS = (
    "gold_by_category",
    "gold_by_tier",
    "gold_gadgets_per_entity",
    "gold_powers_per_entity",
    "gold_entity_statistics",
    "gold_summary",
    "gold_category_distribution",
    "gold_tier_distribution",
)


def gold_frames(
    spark: SparkSession, entities: DataFrame, powers: DataFrame, gadgets: DataFrame, docs: DataFrame
) -> dict[str, DataFrame]:
    """The eight gold aggregates over the given silver tables, lazily."""
    stats = gold.entity_statistics(entities, powers, gadgets)
    return {
        "gold_by_category": gold.by_category(entities),
        "gold_by_tier": gold.by_tier(entities),
        "gold_gadgets_per_entity": gold.children_per_entity(entities, gadgets, "gadget_count", "gadget_names"),
        "gold_powers_per_entity": gold.children_per_entity(entities, powers, "power_count", "power_names"),
        "gold_entity_statistics": gold.order_by_measure(stats, "total_children"),
        "gold_summary": gold.summary(spark, entities, powers, gadgets, docs),
        "gold_category_distribution": gold.category_distribution(entities),
        "gold_tier_distribution": gold.tier_distribution(entities),
    }


def report_frames(entities: DataFrame, powers: DataFrame, gadgets: DataFrame) -> dict[str, DataFrame]:
    """The report outputs that feed the charts and the text report."""
    stats = gold.entity_statistics(entities, powers, gadgets)
    means = reports.mean_by_tier_category(stats)
    return {
        "gold_category_share": gold.category_share(entities),
        "gold_tier_colors": gold.tier_colors(entities),
        "gold_tier_category_counts": gold.tier_category_counts(entities),
        "gold_powers_histogram": reports.histogram(stats, "power_count"),
        "gold_gadgets_histogram": reports.histogram(stats, "gadget_count"),
        "gold_top10": reports.top_k(stats, 10),
        "gold_top15": reports.top_k(stats, 15),
        "gold_scatter_points": reports.scatter_points(stats),
        "gold_complete_sets": reports.complete_sets(stats),
        "gold_mean_by_tier_category": means,
        "gold_heatmap_pivot": reports.heatmap_pivot(means),
        "gold_childless_entities": reports.childless(entities, powers, gadgets),
    }


def register_views(
    spark: SparkSession, entities: DataFrame, powers: DataFrame, gadgets: DataFrame, docs: DataFrame
) -> list[str]:
    """Create or replace the eight gold views; repeating it is harmless."""
    for name, df in gold_frames(spark, entities, powers, gadgets, docs).items():
        df.createOrReplaceTempView(name)
    return list(GOLD_VIEWS)


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "heroes"),
        read_table(spark, root, "hero_powers"),
        read_table(spark, root, "hero_gadgets"),
        read_table(spark, root, "snapshot_docs"),
    )


def _row_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in frames.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def gold_register_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the gold views over the given silver tables; one row per view with its size."""
    names = register_views(spark, *_inputs(spark, root))
    return _row_counts(spark, {n: spark.table(n) for n in names})


def gold_refresh_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write every gold and report output as its own folder, committed together."""
    e, p, g, docs = _inputs(spark, root)
    e, p, g = (t.persist(StorageLevel.MEMORY_AND_DISK) for t in (e, p, g))
    try:
        frames = {**gold_frames(spark, e, p, g, docs), **report_frames(e, p, g)}
        digest = hashlib.sha1(root.encode()).hexdigest()[:12]
        store = VersionedTables(spark, f"{warehouse_root(spark)}/gold/{digest}")
        version = store.commit(frames)
    finally:
        for t in (e, p, g):
            t.unpersist()
    return _row_counts(spark, {n: store.read(n, version) for n in frames})

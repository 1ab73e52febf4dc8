"""Jobs with approximate answers within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import gold, sketches
from strata.sources.tables import read_table


def approx_distinct_entities_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct entity ids per source, within 5% relative error."""
    return sketches.approx_distinct_entities(read_table(spark, root, "snapshot_docs"))


def approx_children_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of children per entity."""
    stats = gold.entity_statistics(
        read_table(spark, root, "heroes"),
        read_table(spark, root, "hero_powers"),
        read_table(spark, root, "hero_gadgets"),
    )
    return sketches.children_quantiles(stats)


def approx_page_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of page bytes per source."""
    return sketches.page_size_quantiles(read_table(spark, root, "snapshot_docs"))

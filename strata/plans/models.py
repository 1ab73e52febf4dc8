"""Model jobs over heroes, hero_powers and hero_gadgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import gold, models
from strata.sources.tables import read_table


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.entity_statistics(
        read_table(spark, root, "heroes"),
        read_table(spark, root, "hero_powers"),
        read_table(spark, root, "hero_gadgets"),
    )


def impute_missing_tier(spark: SparkSession, root: str) -> DataFrame:
    """A predicted tier for every entity whose tier is NULL."""
    return models.impute_tier(_stats(spark, root))


def cluster_entities_by_kit(spark: SparkSession, root: str) -> DataFrame:
    """Every entity with its kit cluster and the cluster's size."""
    return models.cluster_kits(_stats(spark, root))

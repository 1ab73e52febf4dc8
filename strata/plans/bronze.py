"""Bronze jobs over the snapshot history: health, statistics and history analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import graph, history
from strata.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_docs")


def bronze_document_health(spark: SparkSession, root: str) -> DataFrame:
    """Shape, element counts and rule breaks of every stored page."""
    return history.page_health(_docs(spark, root))


def bronze_snapshot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: pages, elements, distinct ids, bytes and loadability."""
    return history.snapshot_stats(_docs(spark, root))


def bronze_duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Page texts stored more than once."""
    return history.duplicate_payloads(_docs(spark, root))


def bronze_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per source, which fields entity and child objects carry and how often."""
    return history.field_inventory(_docs(spark, root))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per source: snapshot count, extraction range, largest gap, late snapshots."""
    return history.source_freshness(_docs(spark, root))


def snapshot_entity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Entities added, removed or changed per snapshot."""
    return history.entity_changes(_docs(spark, root))


def entity_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every entity with its validity interval."""
    return history.version_history(_docs(spark, root))


def entity_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of every entity id."""
    return history.first_last_seen(_docs(spark, root))


def child_parent_moves(spark: SparkSession, root: str) -> DataFrame:
    """Children listed under more than one parent."""
    return history.child_parent_moves(_docs(spark, root))


def child_renames(spark: SparkSession, root: str) -> DataFrame:
    """Children whose name changed."""
    return history.child_renames(_docs(spark, root))


def child_id_reuse_components(spark: SparkSession, root: str) -> DataFrame:
    """Entity ids linked by sharing a child id of the same kind, as components."""
    a = history.child_appearances(_docs(spark, root))
    edges = graph.star_edges(a, ["kind", "child_id"], "entity_id")
    comps = graph.component_sizes(graph.connected_components(edges))
    return comps.select(
        F.col("node").alias("entity_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )

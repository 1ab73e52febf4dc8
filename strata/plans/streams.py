"""Streaming jobs: each drains its input as a stream and returns the maintained result.

State (checkpoints, per-epoch rows, committed tables) lives under the
warehouse folder, keyed by the input tables' files, so running a job again
over the same tables resumes from its checkpoint, and changed tables start a
state of their own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from strata.plans.landing import SnapshotHistory
from strata.session import warehouse_root
from strata.sources.tables import input_identity, read_table, table_path
from strata.spec import ENTITY_DDL
from strata.streaming import snapshots
from strata.streaming.landing import StreamingIngest


def _state_root(spark: SparkSession, job: str, root: str) -> str:
    digest = hashlib.sha1(input_identity(spark, root).encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{job}/{digest}"


def stream_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """heroes kept current from a stream of snapshot pages (hero_powers, hero_gadgets alongside)."""
    state = _state_root(spark, "stream_bronze_to_silver", root)
    proc = snapshots.StreamingSilver(spark, state)
    snapshots.run_snapshot_stream(spark, table_path(root, "snapshot_docs"), proc, f"{state}/checkpoint")
    if proc.store.latest() is None:
        return spark.createDataFrame([], ENTITY_DDL)
    return proc.heroes()


def stream_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entities per category group, maintained while snapshot pages stream in."""
    state = _state_root(spark, "stream_category_counts", root)
    proc = snapshots.StreamingSilver(spark, state)
    snapshots.run_snapshot_stream(spark, table_path(root, "snapshot_docs"), proc, f"{state}/checkpoint")
    if proc.store.latest() is None:
        return spark.createDataFrame([], "category string, entity_count bigint")
    return proc.store.read("category_counts")


def stream_entity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed and changed entities per snapshot, maintained from a page stream."""
    state = _state_root(spark, "stream_entity_changes", root)
    proc = snapshots.StreamingChanges(spark, state)
    snapshots.run_snapshot_stream(spark, table_path(root, "snapshot_docs"), proc, f"{state}/checkpoint")
    if proc.store.latest() is None:
        return spark.createDataFrame(
            [], "source string, snapshot_id bigint, extracted_at timestamp_ntz, entity_id bigint, change string"
        )
    return proc.changes()


def stream_snapshots_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Pages, snapshots and bytes per source and extraction day, from a page stream."""
    state = _state_root(spark, "stream_snapshots_per_day", root)
    return snapshots.snapshots_per_day(spark, table_path(root, "snapshot_docs"), state)


def stream_ingest_landing(spark: SparkSession, root: str) -> DataFrame:
    """Complete landed rounds appended to the history as a stream drains the landing table."""
    state = _state_root(spark, "stream_ingest_landing", root)
    history = SnapshotHistory(spark, table_path(root, "snapshot_docs"), f"{state}/history")
    proc = StreamingIngest(spark, state, read_table(spark, root, "snapshot_docs"), history)
    proc.run(table_path(root, "fetch_landing"), finished=True)
    appended = history.appended()
    if appended is None:
        return spark.createDataFrame(
            [], "snapshot_id bigint, part_no int, source string, extracted_at timestamp_ntz, payload string"
        )
    return appended.select("snapshot_id", "part_no", "source", "extracted_at", "payload")

"""Streams that keep the silver tables and change logs current as pages arrive.

Pages may arrive in any order and any batch split, late snapshots and
repeated rows included. Each micro-batch parses its pages once and stores
the element rows and per-page flags by epoch. It then recomputes only what
the batch can have changed: the entities and children mentioned by the
snapshots it touched (a late snapshot can move an id's versions; a bad page
can reject a snapshot that was accepted before). Because every recomputed
key is rebuilt from all stored rows, the result after the whole input equals
the batch replay, and replaying an epoch after a failure is harmless.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import gold, history, merge
from strata.operators.flatten import count_bad_elements, explode_elements, parse_pages
from strata.sources.snapshots import PAGE_COLUMNS
from strata.sources.tables import VersionedTables
from strata.spec import SNAPSHOT_DDL
from strata.streaming.state import EpochTable, stream_path


CHANGE_COLUMNS = ["source", "snapshot_id", "extracted_at", "entity_id", "change"]


class SnapshotLog:
    """Element rows and page flags of every page seen by a stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.elements = EpochTable(spark, f"{root}/elements")
        self.flags = EpochTable(spark, f"{root}/flags")

    def record(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Store the batch's rows; returns the distinct snapshot ids it touched."""
        parsed = parse_pages(batch.select(*PAGE_COLUMNS)).persist()
        try:
            self.flags.write(
                parsed.select(
                    "snapshot_id", "part_no", "source", "extracted_at", "is_object",
                    count_bad_elements(F.col("items")).alias("bad"),
                ),
                epoch,
            )
            self.elements.write(
                explode_elements(parsed, ["snapshot_id", "part_no", "source", "extracted_at"]), epoch
            )
        finally:
            parsed.unpersist()
        return self.flags.read_epoch(epoch).select("snapshot_id").distinct()

    def verdicts(self) -> DataFrame:
        f = self.flags.read()
        g = f.groupBy("snapshot_id").agg(
            F.bool_and("is_object").alias("objects"), F.sum("bad").alias("_bad"),
            F.first("source").alias("source"), F.first("extracted_at").alias("extracted_at"),
        )
        return g.select(
            "snapshot_id", "source", "extracted_at", "objects",
            (F.col("objects") & (F.col("_bad") == 0)).alias("loadable"),
        )


class StreamingSilver:
    """Keyed tables (and per-category counts) maintained from a page stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = SnapshotLog(spark, root)
        self.store = VersionedTables(spark, f"{root}/state")

    def process(self, batch: DataFrame, epoch: int) -> None:
        touched = self.log.record(batch, epoch)
        elements = history.collapse_copies(self.log.elements.read())
        elements = elements.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._update(elements, touched)
        finally:
            elements.unpersist()

    def _update(self, elements: DataFrame, touched: DataFrame) -> None:
        verdicts = self.log.verdicts()
        accepted = elements.join(verdicts.where("loadable").select("snapshot_id"), "snapshot_id", "left_semi")
        mentioned = elements.join(touched, "snapshot_id", "left_semi")
        ids = mentioned.select(F.col("e").getField("id").alias("id")).where(F.col("id").isNotNull()).distinct()
        keyed = accepted.withColumn("_id", F.col("e").getField("id"))
        affected = keyed.join(ids.withColumnRenamed("id", "_id"), "_id", "left_semi").drop("_id")
        entities = merge.merge_elements(None, affected)
        latest = self.store.latest()
        tables = {}
        if latest is not None:
            old = self.store.read("heroes", latest).join(ids, "id", "left_anti")
            entities = old.unionByName(entities.select(*old.columns))
        entities = entities.persist(StorageLevel.MEMORY_AND_DISK)
        tables["heroes"] = entities
        for kind, name in (("power", "hero_powers"), ("gadget", "hero_gadgets")):
            kid_ids = merge.child_candidates(mentioned, kind).select("id").distinct()
            fresh = merge.first_sightings(
                merge.child_candidates(accepted, kind).join(kid_ids, "id", "left_semi")
            )
            if latest is not None:
                old = self.store.read(name, latest).join(kid_ids, "id", "left_anti")
                fresh = old.unionByName(fresh.select(*old.columns))
            tables[name] = fresh
        tables["skipped"] = verdicts.where(~F.col("loadable")).select("snapshot_id")
        counts = gold.dimension_counts(entities, "category")
        tables["category_counts"] = counts.select(
            F.coalesce("label", F.lit("Unknown")).alias("category"), "entity_count"
        )
        try:
            self.store.commit(tables)
        finally:
            entities.unpersist()

    def heroes(self) -> DataFrame:
        return self.store.read("heroes")


class StreamingChanges:
    """Entity change rows per snapshot, kept equal to the batch diff as pages arrive."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = SnapshotLog(spark, root)
        self.store = VersionedTables(spark, f"{root}/changes")

    def process(self, batch: DataFrame, epoch: int) -> None:
        touched = self.log.record(batch, epoch)
        v = self.log.verdicts()
        kept = v.where("objects").select("snapshot_id", "source", "extracted_at")
        w = Window.partitionBy("source").orderBy("extracted_at", "snapshot_id")
        seq = kept.select("*", F.lag("snapshot_id").over(w).alias("prev_snapshot_id"))
        marked = v.join(touched.withColumn("_t", F.lit(True)), "snapshot_id", "left").select(
            "snapshot_id", "source", "extracted_at", "objects", F.coalesce("_t", F.lit(False)).alias("_t")
        )
        follow = Window.partitionBy("source").orderBy("extracted_at", "snapshot_id").rowsBetween(1, Window.unboundedFollowing)
        nxt = marked.select(
            "snapshot_id", "_t",
            F.first(F.when(F.col("objects"), F.col("snapshot_id")), ignorenulls=True).over(follow).alias("_next"),
        ).where("_t")
        targets = (
            nxt.select("snapshot_id").unionByName(nxt.select(F.col("_next").alias("snapshot_id")))
            .where(F.col("snapshot_id").isNotNull()).distinct()
        )
        # A target's diff reads only its own rows and its predecessor's, so the
        # winners are built for a set bounded by the batch, not the history.
        pairs = seq.join(targets, "snapshot_id", "left_semi")
        needed = (
            pairs.select("snapshot_id")
            .unionByName(pairs.select(F.col("prev_snapshot_id").alias("snapshot_id")))
            .where(F.col("snapshot_id").isNotNull())
            .distinct()
        )
        elements = self.log.elements.read().join(needed, "snapshot_id", "left_semi")
        fresh = history.diff_snapshots(elements, seq, targets)
        latest = self.store.latest()
        if latest is not None:
            old = self.store.read("changes", latest).join(
                targets.unionByName(touched), "snapshot_id", "left_anti"
            ).select(*CHANGE_COLUMNS)
            fresh = old.unionByName(fresh.select(*CHANGE_COLUMNS))
        self.store.commit({"changes": fresh})

    def changes(self) -> DataFrame:
        return self.store.read("changes").select(*CHANGE_COLUMNS)


def run_snapshot_stream(
    spark: SparkSession,
    source_path: str,
    processor,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Read pages from ``source_path`` as a stream until it is drained."""
    reader = spark.readStream.schema(SNAPSHOT_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(stream_path(spark, source_path))
    q = (
        pages.writeStream.foreachBatch(processor.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def snapshots_per_day(spark: SparkSession, source_path: str, root: str) -> DataFrame:
    """Pages, snapshots and bytes per (source, extraction day), maintained by a stream.

    The stream deduplicates pages in its state store and aggregates per
    (source, day, snapshot); each trigger appends the updated groups by
    epoch. The final table keeps the latest row of every group and sums it
    per (source, day). Late rows land in their own day whenever they arrive.
    """
    out = EpochTable(spark, f"{root}/updates")
    pages = spark.readStream.schema(SNAPSHOT_DDL).parquet(stream_path(spark, source_path))
    agg = (
        pages.select("snapshot_id", "part_no", "source", F.to_date("extracted_at").alias("day"), F.octet_length("payload").alias("_bytes"))
        .dropDuplicates(["snapshot_id", "part_no"])
        .groupBy("source", "day", "snapshot_id")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("_bytes").alias("payload_bytes"))
    )
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: out.write(df.withColumn("epoch", F.lit(epoch)), epoch))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = out.read()
    if rows is None:
        return spark.createDataFrame([], "source string, day date, pages bigint, snapshots bigint, payload_bytes bigint")
    last = rows.groupBy("source", "day", "snapshot_id").agg(
        F.max_by(F.struct("pages", "payload_bytes"), "epoch").alias("v")
    )
    return last.groupBy("source", "day").agg(
        F.sum("v.pages").cast("long").alias("pages"),
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("v.payload_bytes").cast("long").alias("payload_bytes"),
    )

"""A stream that turns landed crawl responses into snapshot history.

Attempts are stored by epoch as they arrive. A round is appended once it
is complete and closed. All rounds close when the caller says that the input
is finished, which makes the appended rows exactly those a batch ingest of
the whole landing table gives; a run that has only drained what was there
closes none, since a later run may bring more pages of a round. With
``close_after`` a round also closes once attempts more than that interval newer than its last attempt
have been seen, so appends happen while the stream runs. Appends skip every
(snapshot_id, part_no) the history already holds, so restarts never append
twice. Rounds that are still incomplete when the input is finished are
quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import landing
from strata.spec import LANDING_DDL
from strata.streaming.state import EpochTable, stream_path


class StreamingIngest:
    def __init__(self, spark: SparkSession, root: str, base_docs: DataFrame, history, close_after: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base_docs
        self.history = history
        self.close_after = close_after
        self.attempts = EpochTable(spark, f"{self.root}/attempts")

    def _ready(self, final: bool) -> DataFrame | None:
        seen = self.attempts.read()
        if seen is None:
            return None
        rows = landing.complete_round_pages(seen, self.base)
        if final:
            return rows
        if self.close_after is None:
            return None
        horizon = seen.agg(F.max("requested_at")).first()[0]
        last = seen.groupBy("round_id").agg(F.max("requested_at").alias("_last"))
        closed = last.where(
            F.col("_last") <= F.lit(horizon) - F.expr(f"INTERVAL {self.close_after}")
        ).select(F.col("round_id").alias("snapshot_id"))
        return rows.join(closed, "snapshot_id", "left_semi")

    def process(self, batch: DataFrame, epoch: int) -> None:
        self.attempts.write(batch, epoch)
        rows = self._ready(final=False)
        if rows is not None:
            self.history.append(rows)

    def finish(self) -> None:
        """Append every complete round still pending and quarantine the rest."""
        rows = self._ready(final=True)
        if rows is None:
            return
        self.history.append(rows)
        landing.quarantine(self.attempts.read(), self.base).write.mode("overwrite").parquet(
            f"{self.root}/quarantine"
        )

    def run(
        self, source_path: str, max_files_per_trigger: int | None = None, finished: bool = False
    ) -> None:
        """Take in all available attempts; ``finished`` tells that no more will come."""
        reader = self.spark.readStream.schema(LANDING_DDL)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        q = (
            reader.parquet(stream_path(self.spark, source_path))
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if finished:
            self.finish()

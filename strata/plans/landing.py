"""Landing jobs: round status, ingest of complete rounds, and the full refresh."""

from __future__ import annotations

import uuid
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import gold
from strata.plans.silver import load_snapshot, store_for
from strata.session import warehouse_root
from strata.sources import landing
from strata.sources.fetch import fetch_landing_rows
from strata.sources.snapshots import PAGE_COLUMNS, latest_snapshot_id, snapshot_pages
from strata.sources.tables import _FileSystem, input_identity, read_table


class SnapshotHistory:
    """A snapshot history: a read-only base table plus appended batches.

    Every append is its own folder under ``<root>/appended``, written once
    by a single Spark job; the history is the union of the base and every
    appended folder that finished (has ``_SUCCESS``).
    """

    def __init__(self, spark: SparkSession, base_path: str, root: str):
        self.spark = spark
        self.base_path = base_path
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def _batches(self) -> list[str]:
        out = []
        for name in self._fs.list_dirs(f"{self.root}/appended"):
            path = f"{self.root}/appended/{name}"
            if self._fs.exists(f"{path}/_SUCCESS"):
                out.append(path)
        return sorted(out)

    def appended(self) -> DataFrame | None:
        """Rows appended so far, or None."""
        batches = self._batches()
        return self.spark.read.parquet(*batches) if batches else None

    def read(self) -> DataFrame:
        df = self.spark.read.parquet(self.base_path)
        cols = [*PAGE_COLUMNS, "created_at"]
        df = df.select(*cols)
        batches = self._batches()
        if batches:
            df = df.unionByName(self.spark.read.parquet(*batches).select(*cols))
        return df

    def append(self, rows: DataFrame) -> None:
        """Append the rows whose (snapshot_id, part_no) the history lacks, in a folder of their own."""
        path = f"{self.root}/appended/batch={uuid.uuid4().hex}"
        have = self.read().select("snapshot_id", "part_no")
        fresh = rows.join(have, ["snapshot_id", "part_no"], "left_anti")
        stamped = fresh.select(*PAGE_COLUMNS, F.localtimestamp().cast("timestamp_ntz").alias("created_at"))
        stamped.write.parquet(path)


def _history_for(spark: SparkSession, root: str) -> SnapshotHistory:
    digest = sha1(input_identity(spark, root).encode()).hexdigest()[:12]
    return SnapshotHistory(spark, f"{root.rstrip('/')}/snapshot_docs.parquet", f"{warehouse_root(spark)}/bronze/{digest}")


def landing_round_status(spark: SparkSession, root: str) -> DataFrame:
    """Per landed round: pages, attempts, failures, completeness, loaded."""
    return landing.round_status(read_table(spark, root, "fetch_landing"), read_table(spark, root, "snapshot_docs"))


def source_fetch_json(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every requested page into landing rows and append them to the landing zone, each request once.

    Rows already appended by an earlier run are not fetched again. Failures
    are rows too, without a status where nothing answered.
    """
    zone = f"{warehouse_root(spark)}/landing/{sha1(input_identity(spark, root).encode()).hexdigest()[:12]}"
    names = [f"{zone}/{name}" for name in _FileSystem(spark, zone).list_dirs(zone)]
    done = [path for path in names if _FileSystem(spark, zone).exists(f"{path}/_SUCCESS")]
    requests = read_table(spark, root, "crawl_requests").dropDuplicates(["request_id"]).withColumnRenamed("request_id", "fetch_id")
    if done:
        requests = requests.join(spark.read.parquet(*done).select("fetch_id"), "fetch_id", "left_anti")
    path = f"{zone}/batch={uuid.uuid4().hex}"
    fetch_landing_rows(requests).write.parquet(path)
    return spark.read.parquet(*done, path)


def _ingest(spark: SparkSession, root: str) -> tuple[DataFrame, SnapshotHistory]:
    """Append complete new rounds to the history; quarantine the incomplete ones."""
    fetches = read_table(spark, root, "fetch_landing")
    hist = _history_for(spark, root)
    base = read_table(spark, root, "snapshot_docs")
    rows = landing.complete_round_pages(fetches, base)
    hist.append(rows)
    landing.quarantine(fetches, base).write.mode("overwrite").parquet(f"{hist.root}/quarantine")
    return rows, hist


def ingest_landed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of complete new rounds, appended once to the history."""
    rows, _ = _ingest(spark, root)
    return rows


def refresh_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, load the newest snapshot of the extended history, publish gold; the summary."""
    _, hist = _ingest(spark, root)
    docs = hist.read()
    entities = read_table(spark, root, "heroes")
    children = {"power": read_table(spark, root, "hero_powers"), "gadget": read_table(spark, root, "hero_gadgets")}
    pages = snapshot_pages(docs, latest_snapshot_id(docs), distinct=False)
    store = store_for(spark, "refresh_all_layers", root)
    version = load_snapshot(pages, entities, children, store)
    e, p, g = (store.read(n, version) for n in ("heroes", "hero_powers", "hero_gadgets"))
    from strata.plans.views import register_views

    register_views(spark, e, p, g, docs)
    return gold.summary(spark, e, p, g, docs)

"""Session settings and the shared storage root used by jobs that write."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in the package: ANSI semantics, UTC wall time,
# adaptive execution with partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with whole texts or packed arrays are long; fewer of them travel to Python at once.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # A key that a JSON object repeats has its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

WAREHOUSE_CONF = "spark.strata.warehouse"

# The folder behind each frame that cut_lineage returned in this process.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC, AQE, repeated JSON keys)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def warehouse_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables.

    ``spark.strata.warehouse`` wins; then a ``strata`` folder inside the
    shared checkpoint folder; then one inside Spark's managed-table location
    (``spark.sql.warehouse.dir``). All must live on storage every executor
    sees, as they do on a configured cluster.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/strata"


def cut_lineage(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Materialise ``df`` on shared storage and return a frame reading it.

    The rows are written as a Parquet table in the shared checkpoint folder
    (or the warehouse folder when none is named) and read back, which ends
    the lineage and survives the loss of executors. A file scan, unlike an
    RDD checkpoint, keeps column pruning, filter pushdown and size
    statistics for the plans built on top, and self-joins plan cleanly.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark) or warehouse_root(spark)
    path = f"{base.rstrip('/')}/strata-lineage/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def drop_lineage(table: DataFrame) -> None:
    """Remove the folder that ``cut_lineage`` wrote for ``table``, once no later step reads it."""
    path = _written.pop(table)
    context = table.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)

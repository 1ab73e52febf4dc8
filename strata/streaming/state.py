"""Per-epoch folders written by micro-batches, and the stream source path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import _FileSystem


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a folder as is, a single file as a glob."""
    fs = _FileSystem(spark, path)
    if fs.list_dirs(path) or _is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


class EpochTable:
    """A table grown one folder per micro-batch epoch.

    Writing an epoch overwrites that epoch's folder, so a batch that is
    replayed after a failure replaces its own rows instead of adding them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = _FileSystem(spark, self.path)

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch:010d}")

    def read_epoch(self, epoch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/epoch={epoch:010d}")

    def epochs(self) -> list[str]:
        return sorted(
            f"{self.path}/{n}"
            for n in self._fs.list_dirs(self.path)
            if n.startswith("epoch=") and self._fs.exists(f"{self.path}/{n}/_SUCCESS")
        )

    def read(self) -> DataFrame | None:
        parts = self.epochs()
        if not parts:
            return None
        return self.spark.read.parquet(*parts)

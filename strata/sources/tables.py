"""Reading the layer tables, and committing several tables together.

Parquet folders cannot be changed in place, so a set of tables that must
change together (the three silver tables, say) is written as a new numbered
version folder; the version becomes visible only once a ``_COMMITTED`` marker
is written after every table succeeded. Readers take the highest committed
version. This assumes one writer per store.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "snapshot_docs",
    "fetch_landing",
    "heroes",
    "hero_powers",
    "hero_gadgets",
    "hero_retirements",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))


class _FileSystem:
    """Thin access to the Hadoop file system that backs a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def touch(self, path: str) -> None:
        self._fs.create(self._path_cls(path), True).close()

    def describe(self, path: str) -> list[str]:
        """Name, length and modification time of everything in a folder and in its table folders."""
        found = []
        for s in self._fs.listStatus(self._path_cls(path)):
            found.append(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}")
            if s.isDirectory() and s.getPath().getName().endswith(".parquet"):
                found += self.describe(s.getPath().toString())
        return found

    def list_dirs(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]


def input_identity(spark: SparkSession, root: str) -> str:
    """The tables' files in a folder, with their sizes and times; another text once any of them changes."""
    files = _FileSystem(spark, root)
    return "|".join([root, *sorted(files.describe(root))])


class VersionedTables:
    """A group of tables that are replaced together or not at all."""

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def _version_dir(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        out = []
        for name in self._fs.list_dirs(self.root):
            if name.startswith("v=") and self._fs.exists(
                f"{self.root}/{name}/{self.MARKER}"
            ):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def _next_version(self) -> int:
        names = [n for n in self._fs.list_dirs(self.root) if n.startswith("v=")]
        return max([int(n[2:]) for n in names], default=0) + 1

    def commit(self, tables: dict[str, DataFrame], parallel: int = 4) -> int:
        """Write every table, then mark the version committed; returns it.

        The tables are independent writes, so up to ``parallel`` of them are
        submitted at once and Spark runs their jobs side by side on the same
        executors. A failure part-way leaves an uncommitted folder that
        readers ignore.
        """
        version = self._next_version()
        base = self._version_dir(version)

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            df.write.mode("errorifexists").parquet(f"{base}/{name}")

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for f in [pool.submit(write, item) for item in tables.items()]:
                f.result()
        self._fs.touch(f"{base}/{self.MARKER}")
        return version

    def path(self, name: str, version: int | None = None) -> str:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version in {self.root}")
        return f"{self._version_dir(v)}/{name}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def has(self, name: str, version: int | None = None) -> bool:
        v = self.latest() if version is None else version
        return v is not None and self._fs.exists(f"{self._version_dir(v)}/{name}")


def empty_layers(spark: SparkSession) -> dict[str, DataFrame]:
    """Typed, empty bronze and silver tables for a new feed."""
    from strata.spec import CHILD_TABLE_DDL, ENTITY_DDL, SNAPSHOT_DDL

    return {
        "snapshot_docs": spark.createDataFrame([], SNAPSHOT_DDL),
        "heroes": spark.createDataFrame([], ENTITY_DDL),
        "hero_powers": spark.createDataFrame([], CHILD_TABLE_DDL),
        "hero_gadgets": spark.createDataFrame([], CHILD_TABLE_DDL),
    }


def create_layers(spark: SparkSession, root: str) -> None:
    """Write the empty layer tables as ``<root>/<table>.parquet``; existing tables are an error."""
    for name, df in empty_layers(spark).items():
        df.write.mode("errorifexists").parquet(table_path(root, name))

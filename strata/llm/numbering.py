"""Gapless numbers within groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def shuffle_partitions(rows: DataFrame) -> int:
    """The number of partitions the session gives a shuffle."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each combination of ``groups``, without gaps.

    Each group is dealt over as many parts as a shuffle has partitions, by a
    hash of ``order``. A row's number is the count of rows in the group's
    earlier parts plus its place in its own part, so no task sorts a whole
    group. ``rows`` must give the same rows each time it is read, and
    ``groups`` must hold no nulls. Rows equal in ``order`` get their numbers
    in any order.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(shuffle_partitions(rows))))
    key = [*groups, "_part"]
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        .select(*key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(starts, key)
        .withColumn(name, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_part", "_place", "_start")
    )

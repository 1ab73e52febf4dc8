"""The snapshot history: one row per page of one crawl of one source.

A snapshot is identified by ``snapshot_id``; its pages by ``part_no``. Rows
equal in (snapshot_id, part_no) are copies of each other and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["snapshot_id", "part_no"]
PAGE_COLUMNS = ["snapshot_id", "part_no", "source", "extracted_at", "payload"]


class EmptySnapshotHistory(LookupError):
    """No snapshot qualifies for a load."""


def distinct_pages(docs: DataFrame) -> DataFrame:
    """One row per (snapshot_id, part_no); copies are dropped."""
    return docs.dropDuplicates(PAGE_KEY)


def latest_snapshot_id(docs: DataFrame, source: str | None = None) -> int:
    """Snapshot with the latest extracted_at, ties to the higher snapshot_id.

    Only the two metadata columns are scanned, so no payload is read. Raises
    ``EmptySnapshotHistory`` when nothing qualifies.
    """
    meta = docs.select("snapshot_id", "extracted_at", "source")
    if source is not None:
        meta = meta.where(F.col("source") == F.lit(source))
    row = meta.orderBy(F.desc("extracted_at"), F.desc("snapshot_id")).limit(1).collect()
    if not row:
        which = "any source" if source is None else f"source {source!r}"
        raise EmptySnapshotHistory(f"no snapshot of {which} in the history")
    return int(row[0]["snapshot_id"])


def snapshot_pages(docs: DataFrame, snapshot_id: int, distinct: bool = True) -> DataFrame:
    """The pages of one snapshot (the filter reaches the Parquet scan).

    With ``distinct`` copies are dropped, which shuffles the payloads; merges
    pass False because copies cannot change their result.
    """
    one = docs.where(F.col("snapshot_id") == F.lit(snapshot_id)).select(*PAGE_COLUMNS)
    return distinct_pages(one) if distinct else one


def latest_snapshot(docs: DataFrame, source: str | None = None) -> DataFrame:
    """All pages of the newest snapshot, optionally of one source."""
    return snapshot_pages(docs, latest_snapshot_id(docs, source))

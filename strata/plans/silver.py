"""Silver jobs: flatten, validate and merge snapshots into the keyed tables.

Loads validate before they write: a page that is not a JSON object or an
element with a missing id or bad name rejects the snapshot, and nothing is
written. Accepted loads commit heroes, hero_powers and hero_gadgets (and the
load's reports) as one version of a ``VersionedTables`` store, so the three
tables change together or not at all.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import history, merge
from strata.operators.flatten import (
    column_violations,
    explode_elements,
    flatten_children,
    flatten_entities,
    parse_pages,
)
from strata.session import cut_lineage, warehouse_root
from strata.sources.snapshots import latest_snapshot, latest_snapshot_id, snapshot_pages
from strata.sources.tables import VersionedTables, input_identity, read_table
from strata.spec import NAME_LIMIT, VERSION_DDL


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a string or naive datetime, free of time zones."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


class RejectedSnapshot(ValueError):
    """A snapshot breaks a rule that fails a load."""


def store_for(spark: SparkSession, job: str, *key: object) -> VersionedTables:
    """The versioned store of ``job`` for the given inputs, under the warehouse.

    ``key`` starts with the folder of input tables; changed tables get a new store.
    """
    digest = hashlib.sha1("|".join(map(str, (input_identity(spark, str(key[0])), *key))).encode()).hexdigest()[:12]
    return VersionedTables(spark, f"{warehouse_root(spark)}/{job}/{digest}")


def _state(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    return read_table(spark, root, "heroes"), {
        "power": read_table(spark, root, "hero_powers"),
        "gadget": read_table(spark, root, "hero_gadgets"),
    }


def _pages(spark: SparkSession, root: str, snapshot_id: int | None, source: str | None = None):
    """Pages of one snapshot, copies included (every consumer is copy-proof or dedupes keyed rows)."""
    docs = read_table(spark, root, "snapshot_docs")
    sid = latest_snapshot_id(docs, source) if snapshot_id is None else snapshot_id
    return snapshot_pages(docs, sid, distinct=False)


def validated_elements(pages: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """Element rows of one snapshot's pages, or ``RejectedSnapshot``.

    The pages are parsed once; their elements are written to shared storage,
    and the check, which returns at most five failing rows, reads them there.
    """
    flagged = cut_lineage(history.flagged_elements(pages, limit), "snapshot-elements")
    bad = flagged.where(~F.col("is_object") | F.col("bad")).select("snapshot_id", "part_no", "pos", "is_object").limit(5).collect()
    if bad:
        why = {True: "element with missing id or bad name", False: "page is not a JSON object"}
        detail = "; ".join(f"{r.snapshot_id}/{r.part_no}/{r.pos}: {why[r.is_object]}" for r in bad)
        raise RejectedSnapshot(f"snapshot rejected: {detail}")
    return flagged.where(F.col("pos").isNotNull()).select(*history.PAGE_META, "pos", "e")


def bronze_latest_snapshot(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """All pages of the newest snapshot (optionally of one source)."""
    return latest_snapshot(read_table(spark, root, "snapshot_docs"), source)


def silver_flatten_entities(spark: SparkSession, root: str, snapshot_id: int | None = None) -> DataFrame:
    """Entity elements of one snapshot with positions and lifted names."""
    pages = _pages(spark, root, snapshot_id)
    return flatten_entities(pages).dropDuplicates(["snapshot_id", "part_no", "pos"])


def silver_flatten_powers(spark: SparkSession, root: str, snapshot_id: int | None = None) -> DataFrame:
    """starPowers entries of one snapshot with their parent's id and positions."""
    pages = _pages(spark, root, snapshot_id)
    return flatten_children(pages, "power").dropDuplicates(["snapshot_id", "part_no", "pos", "child_pos"])


def silver_flatten_gadgets(spark: SparkSession, root: str, snapshot_id: int | None = None) -> DataFrame:
    """gadgets entries of one snapshot with their parent's id and positions."""
    pages = _pages(spark, root, snapshot_id)
    return flatten_children(pages, "gadget").dropDuplicates(["snapshot_id", "part_no", "pos", "child_pos"])


def silver_check_columns(spark: SparkSession, root: str, snapshot_id: int | None = None) -> DataFrame:
    """Every NOT NULL and length violation of one snapshot."""
    return column_violations(_pages(spark, root, snapshot_id)).dropDuplicates()


def silver_upsert_entities(spark: SparkSession, root: str) -> DataFrame:
    """heroes after upserting the newest snapshot's entity elements."""
    elements = validated_elements(_pages(spark, root, None))
    entities, _ = _state(spark, root)
    return merge.merge_elements(entities, elements)


def _insert_new(spark: SparkSession, root: str, kind: str) -> DataFrame:
    elements = validated_elements(_pages(spark, root, None))
    _, children = _state(spark, root)
    return merge.insert_new_children(children[kind], merge.child_candidates(elements, kind))


def silver_insert_new_powers(spark: SparkSession, root: str) -> DataFrame:
    """hero_powers plus the newest snapshot's unseen starPowers entries."""
    return _insert_new(spark, root, "power")


def silver_insert_new_gadgets(spark: SparkSession, root: str) -> DataFrame:
    """hero_gadgets plus the newest snapshot's unseen gadgets entries."""
    return _insert_new(spark, root, "gadget")


def silver_audit_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """created_at and updated_at of every entity after merging the newest snapshot."""
    elements = validated_elements(_pages(spark, root, None))
    entities, _ = _state(spark, root)
    return merge.audit_timestamps(entities, elements)


def load_snapshot(
    pages: DataFrame,
    entities: DataFrame,
    children: dict[str, DataFrame],
    store: VersionedTables,
    limit: int = NAME_LIMIT,
) -> int:
    """Validate one snapshot, merge it and commit the three tables; returns the version.

    The pages are parsed once and kept (memory, spilling to disk) while the
    check and the three table writes read them. Coerced child violations
    are committed with the tables as ``violations``.
    """
    parsed = parse_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = column_violations(pages, limit, parsed=parsed)
        bad = found.where(F.col("action") == "fail").limit(5).collect()
        if bad:
            detail = "; ".join(f"{r.kind} {r.snapshot_id}/{r.part_no}/{r.pos}: {r.rule}" for r in bad)
            raise RejectedSnapshot(f"snapshot rejected: {detail}")
        merged, kids = merge.merge_all(entities, children, explode_elements(parsed))
        return store.commit(
            {
                "heroes": merged,
                "hero_powers": kids["power"],
                "hero_gadgets": kids["gadget"],
                "violations": found.where(F.col("action") == "coerce").dropDuplicates(),
            }
        )
    finally:
        parsed.unpersist()


def silver_load(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Merge the newest snapshot into the keyed tables; returns the new heroes."""
    entities, children = _state(spark, root)
    pages = _pages(spark, root, None, source)
    store = store_for(spark, "silver_load", root, source)
    version = load_snapshot(pages, entities, children, store)
    return store.read("heroes", version)


def replay(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Keyed tables rebuilt from the whole history, and the skipped snapshots."""
    merged, kids = merge.merge_all(None, {}, history.accepted_elements(docs))
    skipped = history.verdicts(docs).where(~F.col("loadable")).select("snapshot_id", "reason")
    return merged, kids, skipped


def commit_merge(
    store: VersionedTables,
    docs: DataFrame,
    entities: DataFrame | None,
    children: dict[str, DataFrame | None],
    extra: dict[str, DataFrame] | None = None,
) -> int:
    """Merge every accepted snapshot of ``docs`` and commit; returns the version.

    The history is parsed and exploded once; those rows are kept (memory,
    spilling to disk) while the verdicts (one small row per snapshot) and
    the accepted elements are derived from them and the tables are written.
    """
    flagged = history.flagged_elements(docs).persist(StorageLevel.MEMORY_AND_DISK)
    verdicts = history.verdicts_of(flagged)
    elements = history.collapse_copies(history.accepted_of(flagged, verdicts))
    try:
        merged, kids = merge.merge_all(entities, children, elements)
        tables = {
            "heroes": merged,
            "hero_powers": kids["power"],
            "hero_gadgets": kids["gadget"],
            "skipped": verdicts.where(~F.col("loadable")).select("snapshot_id", "reason"),
            **(extra or {}),
        }
        return store.commit(tables)
    finally:
        flagged.unpersist()


def silver_replay_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the keyed tables from the whole snapshot history; returns heroes."""
    store = store_for(spark, "silver_replay_history", root)
    version = commit_merge(store, read_table(spark, root, "snapshot_docs"), None, {})
    return store.read("heroes", version)


def state_as_of(docs: DataFrame, as_of) -> DataFrame:
    """Entity state from the snapshots extracted at or before ``as_of``."""
    ts = ts_literal(as_of)
    past = docs.where(F.col("extracted_at") <= ts)
    elements = history.collapse_copies(history.accepted_elements(past, ddl=VERSION_DDL))
    return merge.merge_elements(None, elements)


def silver_state_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Entity state at ``as_of``; by default the midpoint of the history's time range."""
    docs = read_table(spark, root, "snapshot_docs")
    if as_of is None:
        row = docs.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi")).first()
        if row["lo"] is None:
            as_of = "1970-01-01 00:00:00"
        else:
            as_of = row["lo"] + (row["hi"] - row["lo"]) / 2
    return state_as_of(docs, as_of)


def catch_up(
    docs: DataFrame,
    entities: DataFrame,
    children: dict[str, DataFrame],
    since,
    store: VersionedTables,
    batch_snapshots: int | None = None,
) -> int | None:
    """Merge every snapshot extracted after ``since`` in order, committing as it goes.

    Each commit holds the three tables, the skipped snapshots of the batch
    and a one-row ``mark`` with the last merged (extracted_at, snapshot_id).
    A restart resumes from the store's latest commit and mark, so no
    snapshot is merged twice. ``batch_snapshots`` bounds the snapshots per
    commit (all pending ones when None). Returns the last version written.
    """
    spark = docs.sparkSession
    latest = store.latest()
    mark_ts, mark_sid = ts_literal(since), None
    if latest is not None:
        entities = store.read("heroes", latest)
        children = {"power": store.read("hero_powers", latest), "gadget": store.read("hero_gadgets", latest)}
        m = store.read("mark", latest).first()
        mark_ts, mark_sid = ts_literal(m["extracted_at"]), F.lit(m["snapshot_id"])
    newer = F.col("extracted_at") > mark_ts
    if mark_sid is not None:
        newer = newer | ((F.col("extracted_at") == mark_ts) & (F.col("snapshot_id") > mark_sid))
    pending = docs.where(newer)
    meta = pending.select("extracted_at", "snapshot_id").distinct().orderBy("extracted_at", "snapshot_id")
    if batch_snapshots is None:
        last = meta.orderBy(F.desc("extracted_at"), F.desc("snapshot_id")).limit(1).collect()
        bounds = [last[0]] if last else []
    else:
        order = meta.select(
            "*", F.row_number().over(Window.orderBy("extracted_at", "snapshot_id")).alias("_n")
        )
        bounds = order.where((F.col("_n") % batch_snapshots == 0)).select("extracted_at", "snapshot_id").collect()
        tail = meta.orderBy(F.desc("extracted_at"), F.desc("snapshot_id")).limit(1).collect()
        if tail and (not bounds or tuple(bounds[-1]) != tuple(tail[0])):
            bounds.append(tail[0])
    version = latest
    lo_ts, lo_sid = mark_ts, mark_sid
    for b in bounds:
        hi_ts, hi_sid = ts_literal(b["extracted_at"]), F.lit(b["snapshot_id"])
        upper = (F.col("extracted_at") < hi_ts) | (
            (F.col("extracted_at") == hi_ts) & (F.col("snapshot_id") <= hi_sid)
        )
        lower = F.col("extracted_at") > lo_ts
        if lo_sid is not None:
            lower = lower | ((F.col("extracted_at") == lo_ts) & (F.col("snapshot_id") > lo_sid))
        chunk = docs.where(lower & upper)
        mark = spark.range(1).select(
            ts_literal(b["extracted_at"]).alias("extracted_at"),
            F.lit(int(b["snapshot_id"])).cast("bigint").alias("snapshot_id"),
        )
        version = commit_merge(store, chunk, entities, children, {"mark": mark})
        entities = store.read("heroes", version)
        children = {"power": store.read("hero_powers", version), "gadget": store.read("hero_gadgets", version)}
        lo_ts, lo_sid = hi_ts, hi_sid
    return version


def state_mark(entities: DataFrame):
    """The newest extraction time reflected in an entity table."""
    return entities.agg(F.max(F.greatest("created_at", "updated_at"))).first()[0]


def silver_catch_up(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Merge every snapshot newer than ``since`` (default: the state's own mark)."""
    docs = read_table(spark, root, "snapshot_docs")
    entities, children = _state(spark, root)
    if since is None:
        since = state_mark(entities) or "1970-01-01 00:00:00"
    store = store_for(spark, "silver_catch_up", root, since)
    version = catch_up(docs, entities, children, since, store)
    if version is None:
        return entities
    return store.read("heroes", version)


def silver_cascade_delete(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Apply retirement requests; writes the three tables and the unknown ids."""
    entities, children = _state(spark, root)
    requests = read_table(spark, root, "hero_retirements")
    ids = merge.retired_ids(requests, until)
    kept, kids = merge.cascade_delete(entities, children, ids)
    unknown = ids.join(entities.select(F.col("id").alias("entity_id")), "entity_id", "left_anti")
    store = store_for(spark, "silver_cascade_delete", root, until)
    version = store.commit(
        {"heroes": kept, "hero_powers": kids["power"], "hero_gadgets": kids["gadget"], "unknown_ids": unknown}
    )
    return store.read("heroes", version)


def retirement_request_status(spark: SparkSession, root: str) -> DataFrame:
    """Each retirement request classified as delete, repeat or unknown_id."""
    entities, _ = _state(spark, root)
    return merge.retirement_outcomes(read_table(spark, root, "hero_retirements"), entities)

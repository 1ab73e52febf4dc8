"""Keyed merges of snapshot elements into the entity and child tables.

The sequential rule of a load is: within one snapshot the last element of an
id wins; the winner's name, tier and category replace the stored values even
when NULL; ``created_at`` is set on insert and ``updated_at`` moves only when
a value changes byte-wise (NULL equals NULL); children are inserted only if
their id is new, the first candidate winning. Because every step is decided
per id, merging any number of snapshots one after another has a closed form:
order an id's snapshot winners by (extracted_at, snapshot_id) behind its
stored row, compare each with the one before it (``lag``), and aggregate.
That is one shuffle by id however many snapshots are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.flatten import entity_columns, explode_children
from strata.spec import CHILD_KINDS, NAME_LIMIT

VALUE_COLUMNS = ["name", "tier", "category"]
ENTITY_COLUMNS = ["id", *VALUE_COLUMNS, "created_at", "updated_at"]
CHILD_COLUMNS = ["id", "entity_id", "name", "description", "created_at", "updated_at"]


def same_values(a: list[Column], b: list[Column]) -> Column:
    """Byte-wise equality of value lists, NULL equal to NULL."""
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def snapshot_winners(elements: DataFrame) -> DataFrame:
    """Per (id, snapshot_id) the last element by (part_no, pos).

    ``elements`` has snapshot_id, extracted_at, part_no, pos and the element
    struct ``e``. The rows are hash-partitioned by id once; the winner
    window and every later per-id step reuse that partitioning.
    """
    rows = elements.select(
        "snapshot_id", "extracted_at", "part_no", "pos", *entity_columns()
    ).where(F.col("id").isNotNull())
    w = Window.partitionBy("id", "snapshot_id").orderBy(F.desc("part_no"), F.desc("pos"))
    return (
        rows.repartition("id")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("id", "snapshot_id", "extracted_at", *VALUE_COLUMNS)
    )


def flag_changes(state: DataFrame | None, winners: DataFrame) -> DataFrame:
    """Stored rows (``_src`` 0) and winners (``_src`` 1) with a ``changed`` flag.

    A winner is changed when it is the first row of its id or differs from
    the row before it in (stored, extracted_at, snapshot_id) order.
    """
    v = winners.select(
        "id",
        *VALUE_COLUMNS,
        F.lit(1).alias("_src"),
        "extracted_at",
        "snapshot_id",
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    if state is not None:
        v = _state_rows(state).drop("part_no", "pos").unionByName(v)
    w = Window.partitionBy("id").orderBy("_src", "extracted_at", "snapshot_id")
    return v.withColumn("changed", _changed(w))


def _state_rows(state: DataFrame) -> DataFrame:
    return state.select(
        "id",
        *VALUE_COLUMNS,
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
        F.lit(None).cast("bigint").alias("snapshot_id"),
        F.lit(None).cast("int").alias("part_no"),
        F.lit(None).cast("int").alias("pos"),
        "created_at",
        "updated_at",
    )


def _changed(w: Window) -> Column:
    prev = F.lag(F.struct(*VALUE_COLUMNS)).over(w)
    return (F.col("_src") == 1) & (
        prev.isNull()
        | ~same_values([F.col(c) for c in VALUE_COLUMNS], [prev.getField(c) for c in VALUE_COLUMNS])
    )


def flag_versions(state: DataFrame | None, elements: DataFrame) -> DataFrame:
    """Per id: the stored row and each snapshot's winning element, flagged ``changed``.

    One hash partitioning by id serves everything: the rows are sorted by
    (stored first, extracted_at, snapshot_id, part_no, pos); a snapshot's
    winner is its last row (``lead`` sees another snapshot or nothing);
    ``lag`` over the winners, same partitioning and a prefix of the same
    order, compares each with the one before it. Copies of a page give
    identical rows and so change nothing.
    """
    rows = elements.select(
        "snapshot_id", "extracted_at", "part_no", F.col("pos").cast("int").alias("pos"), *entity_columns()
    ).where(F.col("id").isNotNull())
    v = rows.select(
        "id",
        *VALUE_COLUMNS,
        F.lit(1).alias("_src"),
        "extracted_at",
        "snapshot_id",
        "part_no",
        "pos",
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    if state is not None:
        v = _state_rows(state).unionByName(v)
    w = Window.partitionBy("id").orderBy("_src", "extracted_at", "snapshot_id", "part_no", "pos")
    nxt = F.lead("snapshot_id").over(w)
    last = (F.col("_src") == 0) | nxt.isNull() | (nxt != F.col("snapshot_id"))
    winners = v.withColumn("_last", last).where("_last").drop("_last", "part_no", "pos")
    w2 = Window.partitionBy("id").orderBy("_src", "extracted_at", "snapshot_id")
    return winners.withColumn("changed", _changed(w2))


def merge_flagged(flagged: DataFrame) -> DataFrame:
    """The entity table from ``flag_changes`` or ``flag_versions`` rows."""
    order = F.struct("_src", "extracted_at", "snapshot_id")
    agg = flagged.groupBy("id").agg(
        F.max_by(F.struct(*VALUE_COLUMNS), order).alias("v"),
        F.max(F.when(F.col("_src") == 0, F.col("created_at"))).alias("_s_created"),
        F.max(F.when(F.col("_src") == 0, F.col("updated_at"))).alias("_s_updated"),
        F.min(F.when(F.col("_src") == 1, F.col("extracted_at"))).alias("_first"),
        F.max(F.when(F.col("changed"), F.col("extracted_at"))).alias("_last_change"),
    )
    return agg.select(
        "id",
        *[F.col("v").getField(c).alias(c) for c in VALUE_COLUMNS],
        F.coalesce("_s_created", "_first").alias("created_at"),
        F.coalesce("_last_change", "_s_updated").alias("updated_at"),
    )


def merge_elements(state: DataFrame | None, elements: DataFrame) -> DataFrame:
    """The entity table after merging the element rows of any number of snapshots."""
    return merge_flagged(flag_versions(state, elements))


def merge_entities(state: DataFrame | None, winners: DataFrame) -> DataFrame:
    """The entity table after merging per-snapshot ``winners`` in time order.

    ``state`` may be None for an empty table. Ids absent from ``winners``
    keep their rows unchanged.
    """
    return merge_flagged(flag_changes(state, winners))


def child_candidates(elements: DataFrame, kind: str, limit: int = NAME_LIMIT) -> DataFrame:
    """Coerced child rows offered by ``elements`` for ``kind``.

    id 0 when missing; name '' when missing, else its first ``limit``
    characters; entity_id is the element's id; description as given.
    """
    keep = ["snapshot_id", "extracted_at", "part_no", "pos"]
    kids = explode_children(elements, kind, keep)
    c = F.col("c")
    return kids.select(
        *keep,
        "child_pos",
        F.coalesce(c.getField("id"), F.lit(0).cast("bigint")).alias("id"),
        "entity_id",
        F.coalesce(F.substring(c.getField("name"), 1, limit), F.lit("")).alias("name"),
        c.getField("description").alias("description"),
    )


def first_sightings(candidates: DataFrame) -> DataFrame:
    """Per child id its first candidate by (extracted_at, snapshot_id, part_no, pos, child_pos)."""
    w = Window.partitionBy("id").orderBy(
        "extracted_at", "snapshot_id", "part_no", "pos", "child_pos"
    )
    return (
        candidates.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "id",
            "entity_id",
            "name",
            "description",
            F.col("extracted_at").alias("created_at"),
            F.col("extracted_at").alias("updated_at"),
        )
    )


def insert_new_children(state: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Existing rows unchanged, plus first sightings of ids the table lacks."""
    first = first_sightings(candidates)
    if state is None:
        return first
    new = first.join(state.select("id"), "id", "left_anti")
    return state.select(*CHILD_COLUMNS).unionByName(new.select(*CHILD_COLUMNS))


def merge_all(
    entities: DataFrame | None,
    children: dict[str, DataFrame | None],
    elements: DataFrame,
    limit: int = NAME_LIMIT,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge accepted element rows into the entity table and every child table."""
    merged = merge_elements(entities, elements)
    kids = {
        kind: insert_new_children(children.get(kind), child_candidates(elements, kind, limit))
        for kind in CHILD_KINDS
    }
    return merged, kids


def audit_timestamps(state: DataFrame | None, elements: DataFrame) -> DataFrame:
    """id, created_at and updated_at after merging the element rows."""
    return merge_elements(state, elements).select("id", "created_at", "updated_at")


def find_orphans(entities: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose entity_id is not an entity id: kind, id, entity_id, name."""
    ids = entities.select(F.col("id").alias("entity_id"))
    out = None
    for kind, table in children.items():
        rows = table.join(ids, "entity_id", "left_anti").select(
            F.lit(kind).alias("kind"), "id", "entity_id", "name"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def retirement_outcomes(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Classify each request: 'repeat', else 'delete' or 'unknown_id'.

    A request repeats when an earlier one by (requested_at, retirement_id)
    names the same entity. The first request per entity is found with an
    aggregate, so no group is ever sorted as a whole.
    """
    first = requests.groupBy("entity_id").agg(
        F.min(F.struct("requested_at", "retirement_id")).alias("_first")
    )
    known = entities.select(F.col("id").alias("entity_id"), F.lit(True).alias("_known"))
    r = requests.join(first, "entity_id").join(known, "entity_id", "left")
    is_first = (F.col("_first.requested_at") == F.col("requested_at")) & (
        F.col("_first.retirement_id") == F.col("retirement_id")
    )
    outcome = (
        F.when(~is_first, F.lit("repeat"))
        .when(F.col("_known").isNotNull(), F.lit("delete"))
        .otherwise(F.lit("unknown_id"))
    )
    return r.select("retirement_id", "entity_id", "requested_at", outcome.alias("outcome"))


def retired_ids(requests: DataFrame, until: str | None = None) -> DataFrame:
    """Distinct entity ids requested for deletion at or before ``until``."""
    r = requests
    if until is not None:
        text = until if isinstance(until, str) else until.isoformat(sep=" ")
        r = r.where(F.col("requested_at") <= F.lit(text).cast("timestamp_ntz"))
    return r.select("entity_id").distinct()


def cascade_delete(
    entities: DataFrame, children: dict[str, DataFrame], ids: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove the given entity ids and every child row pointing at them."""
    gone = ids.select(F.col("entity_id").alias("id"))
    kept = entities.join(gone, "id", "left_anti")
    kids = {
        kind: t.join(ids.select("entity_id"), "entity_id", "left_anti").select(*t.columns)
        for kind, t in children.items()
    }
    return kept.select(*entities.columns), kids

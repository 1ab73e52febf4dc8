"""Analyses of the whole snapshot history.

Copies of a page produce identical element rows, so every operator here is
built from aggregates that give the same answer when a row is seen twice
(min, max, max_by, count of distinct values, first sighting). That makes
the page-level deduplication shuffle unnecessary: the history is parsed and
exploded in one narrow pass and the first shuffle is the one the analysis
needs anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.documents import json_document
from strata.operators.flatten import (
    count_bad_elements,
    is_bad,
    explode_all_children,
    explode_elements,
    parse_pages,
    snapshot_verdicts,
)
from strata.operators.merge import VALUE_COLUMNS, flag_versions, same_values, snapshot_winners
from strata.session import cut_lineage
from strata.sources.snapshots import PAGE_COLUMNS
from strata.spec import (
    CHILD_KINDS,
    CHILD_REF_DDL,
    ENTITY_RULES_DDL,
    NAME_LIMIT,
    PAGE_DDL,
    RULES_DDL,
    VERSION_DDL,
)

PAGE_META = ["snapshot_id", "part_no", "source", "extracted_at"]


def history_elements(docs: DataFrame, ddl: str = PAGE_DDL) -> DataFrame:
    """Element rows of every object page: page columns, ``pos`` and struct ``e``."""
    return explode_elements(parse_pages(docs.select(*PAGE_COLUMNS), ddl), PAGE_META)


def verdicts(docs: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """snapshot_id, loadable, reason for every snapshot of the history."""
    return snapshot_verdicts(parse_pages(docs.select(*PAGE_COLUMNS), ENTITY_RULES_DDL), limit)


def collapse_copies(elements: DataFrame) -> DataFrame:
    """Element rows with page copies collapsed.

    Copies give identical element rows, so the result never changes; what
    changes is skew. A page copied many times would otherwise put every
    copy of its elements into the same per-id task. The hash aggregate keeps
    one row per (snapshot_id, part_no, pos), merging copies before the
    shuffle.
    """
    return elements.dropDuplicates(["snapshot_id", "part_no", "pos"])


def flagged_elements(docs: DataFrame, limit: int = NAME_LIMIT, ddl: str = PAGE_DDL) -> DataFrame:
    """Every element row with its page's ``is_object`` and its own ``bad`` flag.

    Pages without elements (non-objects, missing or empty lists) keep one
    row with NULL ``pos`` so that verdicts can be computed from these rows
    alone, in the same pass that produces the elements.
    """
    parsed = parse_pages(docs.select(*PAGE_COLUMNS), ddl)
    rows = parsed.select(*PAGE_META, "is_object", F.posexplode_outer("items").alias("pos", "e"))
    return rows.withColumn("bad", F.col("pos").isNotNull() & is_bad(F.col("e"), limit))


def verdicts_of(flagged: DataFrame) -> DataFrame:
    """snapshot_id, loadable, reason from ``flagged_elements`` rows."""
    g = flagged.groupBy("snapshot_id").agg(
        F.bool_and("is_object").alias("all_objects"), F.bool_or("bad").alias("any_bad")
    )
    reason = (
        F.when(~F.col("all_objects"), F.lit("page is not a JSON object"))
        .when(F.col("any_bad"), F.lit("element with missing id or bad name"))
    )
    return g.select(
        "snapshot_id", (F.col("all_objects") & ~F.col("any_bad")).alias("loadable"), reason.alias("reason")
    )


def accepted_of(flagged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Element rows of loadable snapshots, from ``flagged_elements`` rows."""
    ok = verdicts.where("loadable").select("snapshot_id")
    return flagged.where(F.col("pos").isNotNull()).join(ok, "snapshot_id", "left_semi").select(
        *PAGE_META, "pos", "e"
    )


def accepted_elements(docs: DataFrame, limit: int = NAME_LIMIT, ddl: str = PAGE_DDL) -> DataFrame:
    """Element rows of the snapshots a load accepts (all pages objects, no bad element).

    The pages are parsed once; their elements are written to shared storage,
    and both the verdicts and the rows are read from there.
    """
    flagged = cut_lineage(flagged_elements(docs, limit, ddl), "elements")
    return accepted_of(flagged, verdicts_of(flagged))


def integer_id_elements(docs: DataFrame) -> DataFrame:
    """Elements whose id is a JSON integer, with id and name lifted."""
    e = F.col("e")
    return history_elements(docs, ENTITY_RULES_DDL).select(
        *PAGE_META, "pos", e.getField("id").alias("id"), e.getField("name").alias("name")
    ).where(F.col("id").isNotNull())


def version_history(docs: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """Every version of every entity with its validity interval.

    A version starts at an accepted snapshot whose winner differs byte-wise
    from the id's previous winner; valid_to is the next version's start.
    """
    flagged = flag_versions(None, collapse_copies(accepted_elements(docs, limit, VERSION_DDL)))
    starts = flagged.where("changed")
    w = Window.partitionBy("id").orderBy("extracted_at", "snapshot_id")
    return starts.select(
        F.col("id").alias("entity_id"),
        "snapshot_id",
        *VALUE_COLUMNS,
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(w).alias("valid_to"),
    )


def first_last_seen(docs: DataFrame) -> DataFrame:
    """Per integer id: first and last sighting, snapshots, sources, latest name."""
    rows = integer_id_elements(docs)
    order = F.struct("extracted_at", "snapshot_id", "part_no", "pos")
    return rows.groupBy(F.col("id").alias("entity_id")).agg(
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count_distinct("source").alias("sources"),
        F.max_by("name", order).alias("last_name"),
    )


def snapshot_sequence(docs: DataFrame, keep: DataFrame | None = None) -> DataFrame:
    """snapshot_id, source, extracted_at and the previous snapshot of its source.

    Only the metadata columns are read; the window runs over one row per
    snapshot, so even the busiest source is a small partition.
    """
    meta = docs.select("snapshot_id", "source", "extracted_at").distinct()
    if keep is not None:
        meta = meta.join(keep, "snapshot_id", "left_semi")
    w = Window.partitionBy("source").orderBy("extracted_at", "snapshot_id")
    return meta.select(
        "snapshot_id",
        "source",
        "extracted_at",
        F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
        F.lead("snapshot_id").over(w).alias("next_snapshot_id"),
    )


def diff_snapshots(
    elements: DataFrame, seq: DataFrame, targets: DataFrame | None = None, checkpoint: bool = True
) -> DataFrame:
    """Change rows of each snapshot in ``seq`` against its ``prev_snapshot_id``.

    ``elements`` holds the element rows of the kept snapshots; ``targets``
    optionally limits which snapshots get rows. The diff is an equi-join of
    winners on (snapshot_id, entity id), so work spreads over all keys
    rather than over sources. The winners feed three joins; they are
    checkpointed to the shared checkpoint folder first so the history is
    parsed once, not once per join.
    """
    winners = snapshot_winners(elements).select("id", "snapshot_id", *VALUE_COLUMNS)
    if checkpoint:
        winners = cut_lineage(winners, "winners")
    s = seq.select("snapshot_id", "prev_snapshot_id", "source", "extracted_at")
    if targets is not None:
        s = s.join(targets, "snapshot_id", "left_semi")
    cur = winners.join(s, "snapshot_id")
    prev = winners.select(
        "id",
        F.col("snapshot_id").alias("prev_snapshot_id"),
        F.lit(True).alias("_present"),
        *[F.col(c).alias(f"_p_{c}") for c in VALUE_COLUMNS],
    )
    j = cur.join(prev, ["prev_snapshot_id", "id"], "left")
    same = same_values([F.col(c) for c in VALUE_COLUMNS], [F.col(f"_p_{c}") for c in VALUE_COLUMNS])
    change = F.when(F.col("_present").isNull(), F.lit("added")).when(~same, F.lit("changed"))
    added_changed = j.select(
        "source", "snapshot_id", "extracted_at", F.col("id").alias("entity_id"), change.alias("change")
    ).where(F.col("change").isNotNull())
    pairs = s.where(F.col("prev_snapshot_id").isNotNull())
    removed = (
        winners.select(F.col("snapshot_id").alias("prev_snapshot_id"), "id")
        .join(pairs, "prev_snapshot_id")
        .join(winners.select("snapshot_id", "id"), ["snapshot_id", "id"], "left_anti")
        .select(
            "source", "snapshot_id", "extracted_at", F.col("id").alias("entity_id"),
            F.lit("removed").alias("change"),
        )
    )
    return added_changed.unionByName(removed)


def entity_changes(docs: DataFrame) -> DataFrame:
    """Entities added, removed or changed per snapshot against the previous one of its source.

    Snapshots with a non-object page are left out of the sequence.
    """
    flagged = cut_lineage(flagged_elements(docs, ddl=VERSION_DDL), "elements")
    keep = flagged.groupBy("snapshot_id").agg(F.bool_and("is_object").alias("ok")).where("ok").select("snapshot_id")
    seq = snapshot_sequence(docs, keep)
    elements = flagged.where(F.col("pos").isNotNull()).join(keep, "snapshot_id", "left_semi")
    return diff_snapshots(elements, seq)


def child_appearances(docs: DataFrame, parent_id: bool = True) -> DataFrame:
    """kind, child_id, entity_id, name and ordering columns of every child sighting.

    Only children with an integer id; with ``parent_id`` also only under an
    element with an integer id.
    """
    elements = history_elements(docs, CHILD_REF_DDL)
    if parent_id:
        elements = elements.where(F.col("e").getField("id").isNotNull())
    keep = ["snapshot_id", "part_no", "extracted_at", "pos"]
    rows = explode_all_children(elements, keep)
    return rows.select(
        "kind",
        F.col("c").getField("id").alias("child_id"),
        "entity_id",
        F.col("c").getField("name").alias("name"),
        *keep,
        "child_pos",
    ).where(F.col("child_id").isNotNull())


def child_parent_moves(docs: DataFrame) -> DataFrame:
    """Children listed under two or more parents: one row per (kind, child, parent)."""
    a = child_appearances(docs)
    order = F.struct("extracted_at", "snapshot_id", "part_no", "pos", "child_pos")
    per_parent = a.groupBy("kind", "child_id", "entity_id").agg(
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
        F.min(order).alias("_first"),
    )
    w = Window.partitionBy("kind", "child_id")
    ranked = per_parent.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_parents"),
        F.min("_first").over(w).alias("_earliest"),
    )
    return ranked.where(F.col("_parents") >= 2).select(
        "kind",
        "child_id",
        "entity_id",
        "first_seen",
        "last_seen",
        (F.col("_first") == F.col("_earliest")).alias("first_parent"),
    )


def child_renames(docs: DataFrame) -> DataFrame:
    """Children with two or more distinct names: first and last name, name count."""
    a = child_appearances(docs, parent_id=False).where(F.col("name").isNotNull())
    order = F.struct("extracted_at", "snapshot_id", "part_no", "pos", "child_pos")
    g = a.groupBy("kind", "child_id").agg(
        F.min_by("name", order).alias("first_name"),
        F.max_by("name", order).alias("last_name"),
        F.count_distinct("name").alias("names"),
    )
    return g.where(F.col("names") >= 2)


def page_health(docs: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """Per distinct page: object and list flags, element and rule-break counts, bytes."""
    from strata.operators.flatten import count_bad_children

    parsed = parse_pages(docs.select(*PAGE_COLUMNS), RULES_DDL)
    rows = parsed.select(
        *PAGE_META,
        "is_object",
        F.col("items").isNotNull().alias("has_list"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("elements"),
        count_bad_elements(F.col("items"), limit).alias("bad_entities"),
        count_bad_children(F.col("items"), limit).alias("bad_children"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )
    return rows.dropDuplicates(["snapshot_id", "part_no"])


def snapshot_stats(docs: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """Per snapshot: pages, elements, distinct integer ids, bytes and loadability."""
    parsed = parse_pages(docs.select(*PAGE_COLUMNS), ENTITY_RULES_DDL)
    ids = F.filter(
        F.transform(F.coalesce("items", F.array()), lambda e: e.getField("id")),
        lambda x: x.isNotNull(),
    )
    pages = parsed.select(
        *PAGE_META,
        "is_object",
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("_n"),
        count_bad_elements(F.col("items"), limit).alias("_bad"),
        F.octet_length("payload").cast("long").alias("_bytes"),
        ids.alias("_ids"),
    ).dropDuplicates(["snapshot_id", "part_no"])
    rows = pages.select("*", F.posexplode_outer("_ids").alias("_i", "_id"))
    head = F.col("_i").isNull() | (F.col("_i") == 0)
    g = rows.groupBy("snapshot_id").agg(
        F.first("source").alias("source"),
        F.first("extracted_at").alias("extracted_at"),
        F.count_distinct("part_no").alias("pages"),
        F.sum(F.when(head, F.col("_n")).otherwise(0)).cast("long").alias("elements"),
        F.count_distinct("_id").alias("distinct_entities"),
        F.sum(F.when(head, F.col("_bytes")).otherwise(0)).cast("long").alias("payload_bytes"),
        F.bool_and("is_object").alias("_objects"),
        F.sum(F.when(head, F.col("_bad")).otherwise(0)).alias("_bad"),
    )
    return g.select(
        "snapshot_id", "source", "extracted_at", "pages", "elements", "distinct_entities",
        "payload_bytes", (F.col("_objects") & (F.col("_bad") == 0)).alias("loadable"),
    )


def duplicate_payloads(docs: DataFrame) -> DataFrame:
    """Page texts stored under more than one (snapshot_id, part_no).

    Pages are grouped by the SHA-256 digest and byte length of the payload,
    so the shuffle moves 40 bytes per page instead of the text.
    """
    pages = docs.select(
        "snapshot_id", "part_no", "source", "extracted_at",
        F.sha2("payload", 256).alias("_digest"), F.octet_length("payload").alias("_len"),
    ).dropDuplicates(["snapshot_id", "part_no"])
    g = pages.groupBy("_digest", "_len").agg(
        F.min(F.struct("extracted_at", "snapshot_id", "part_no")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source").alias("sources"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    return g.where(F.col("copies") > 1).select(
        F.col("_first.snapshot_id").alias("first_snapshot_id"),
        F.col("_first.part_no").alias("first_part_no"),
        "copies", "sources", "last_extracted_at",
    )


def source_freshness(docs: DataFrame) -> DataFrame:
    """Per source: snapshots, extraction range, largest gap, late-appended snapshots."""
    meta = docs.select("source", "snapshot_id", "extracted_at").distinct()
    w_gap = Window.partitionBy("source").orderBy("extracted_at")
    times = meta.select("source", "extracted_at").distinct()
    gaps = times.select(
        "source",
        (F.unix_timestamp("extracted_at") - F.unix_timestamp(F.lag("extracted_at").over(w_gap))).alias("_gap"),
    ).groupBy("source").agg(F.max("_gap").cast("long").alias("max_gap_seconds"))
    w_late = Window.partitionBy("source").orderBy("snapshot_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    late = meta.select(
        "source", "snapshot_id", "extracted_at",
        F.max("extracted_at").over(w_late).alias("_prev_max"),
    )
    g = late.groupBy("source").agg(
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.count_if(F.col("_prev_max") > F.col("extracted_at")).cast("long").alias("late_snapshots"),
    )
    return g.join(gaps, "source", "left").select(
        "source", "snapshots", "first_extracted_at", "last_extracted_at",
        "max_gap_seconds", "late_snapshots",
    )


def field_inventory(docs: DataFrame) -> DataFrame:
    """Per (source, field): objects carrying the key, how many hold null, first/last seen.

    Elements and child entries are read as maps so every key is visible, a
    repeated key once. One generator emits the objects of an element (itself
    and its child entries), a second their keys, so each page is parsed once.
    Copies of a page add identical rows, so per-page counts are divided by the
    page's number of copies, which comes from the metadata columns alone; every
    aggregate stays a plain partial sum.
    """
    items = F.try_variant_get(json_document("payload"), "$.list", "array<variant>")
    el = docs.select(*PAGE_META, F.posexplode(items).alias("pos", "e"))

    def fields(entry: Column) -> Column:
        return F.try_variant_get(entry, "$", "map<string,variant>")

    def tagger(prefix: str):
        return lambda entry, i: F.struct(F.lit(prefix).alias("prefix"), i.alias("child_pos"), fields(entry).alias("m"))

    objects = [F.transform(F.array("e"), lambda e: F.struct(F.lit("entity.").alias("prefix"), F.lit(-1).alias("child_pos"), fields(e).alias("m")))]
    for kind, key in CHILD_KINDS.items():
        arr = F.coalesce(F.try_variant_get("e", f"$.{key}", "array<variant>"), F.array())
        objects.append(F.transform(arr, tagger(f"{kind}.")))
    objs = el.select(*PAGE_META, "pos", F.explode(F.concat(*objects)).alias("o")).where(
        F.col("o.m").isNotNull()
    )
    rows = objs.select(
        *PAGE_META, "pos", F.col("o.prefix").alias("prefix"), F.col("o.child_pos").alias("child_pos"),
        F.explode("o.m").alias("k", "v"),
    ).select(
        *PAGE_META, "pos", "child_pos",
        F.concat("prefix", "k").alias("field"), (F.col("v").isNull() | F.is_variant_null("v")).alias("is_null"),
    )
    copies = docs.groupBy("snapshot_id", "part_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_page = rows.groupBy("snapshot_id", "part_no", "field").agg(
        F.first("source").alias("source"),
        F.first("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_null").alias("_nn"),
    ).join(copies, ["snapshot_id", "part_no"])
    per_page = per_page.select(
        "source", "field", "extracted_at",
        (F.col("_n") / F.col("_copies")).cast("long").alias("_objects"),
        (F.col("_nn") / F.col("_copies")).cast("long").alias("_nulls"),
    )
    return per_page.groupBy("source", "field").agg(
        F.sum("_objects").cast("long").alias("objects"),
        F.sum("_nulls").cast("long").alias("null_values"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )

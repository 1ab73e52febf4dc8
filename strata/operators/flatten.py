"""Parsing pages and flattening them into entity and child rows.

A page is accepted as a JSON object when its whole text is one JSON object
(``json_document``: truncated text, array roots and trailing text fail). Of its
``list`` only the fields that a job reads are taken; a field that is missing,
null or of another JSON type becomes NULL, so a quoted id and a numeric name
are NULL, and an entry that is not an object stays as an entry of NULLs. Rows are produced with ``posexplode`` so that every
element and child keeps its 0-based position, which the merge order needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.documents import json_document, typed
from strata.spec import CHILD_KINDS, NAME_LIMIT, PAGE_DDL, RULES_DDL, VERSION_DDL


def parse_pages(pages: DataFrame, ddl: str = PAGE_DDL) -> DataFrame:
    """Add ``is_object`` and ``items`` (the parsed list; NULL when absent).

    ``ddl`` is the page schema; pass a narrower one when fewer fields are read.
    """
    entries = StructType.fromDDL(f"page: {ddl}")["page"].dataType["list"].dataType
    parsed = pages.withColumn("_document", json_document("payload"))
    return parsed.withColumns(
        {"is_object": F.col("_document").isNotNull(), "items": typed(F.col("_document"), entries, "$.list")}
    ).drop("_document")


def is_bad(entry: Column, limit: int = NAME_LIMIT) -> Column:
    """An element or child breaking a NOT NULL or length rule (NULL entry too)."""
    return (
        entry.isNull()
        | entry.getField("id").isNull()
        | entry.getField("name").isNull()
        | (F.char_length(entry.getField("name")) > limit)
    )


def entry_rules(entry: Column, limit: int = NAME_LIMIT) -> Column:
    """Array of the rule names an element or child breaks."""
    name = entry.getField("name")
    return F.array_compact(
        F.array(
            F.when(entry.isNull() | entry.getField("id").isNull(), F.lit("missing_id")),
            F.when(entry.isNull() | name.isNull(), F.lit("missing_name")),
            F.when(F.char_length(name) > limit, F.lit("long_name")),
        )
    )


def count_bad_elements(items: Column, limit: int = NAME_LIMIT) -> Column:
    """Number of elements of ``items`` that break a rule (0 for NULL)."""
    return F.size(F.filter(F.coalesce(items, F.array()), lambda e: is_bad(e, limit))).cast(
        "long"
    )


def count_bad_children(items: Column, limit: int = NAME_LIMIT) -> Column:
    """Number of child entries, over all kinds, that break a rule."""

    def per_element(acc: Column, e: Column) -> Column:
        total = acc
        for key in CHILD_KINDS.values():
            arr = F.coalesce(e.getField(key), F.array())
            total = total + F.size(F.filter(arr, lambda c: is_bad(c, limit)))
        return total

    return F.aggregate(F.coalesce(items, F.array()), F.lit(0), per_element).cast("long")


def explode_elements(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element: page columns, ``pos`` and the element struct ``e``."""
    cols = keep or ["snapshot_id", "part_no", "source", "extracted_at"]
    return parsed.select(*cols, F.posexplode("items").alias("pos", "e"))


def entity_columns(e: Column | None = None) -> list[Column]:
    """id, name, tier and category lifted from an element struct (default ``e``)."""
    e = F.col("e") if e is None else e
    return [
        e.getField("id").alias("id"),
        e.getField("name").alias("name"),
        e.getField("rarity").getField("name").alias("tier"),
        e.getField("class").getField("name").alias("category"),
    ]


def explode_children(elements: DataFrame, kind: str, keep: list[str]) -> DataFrame:
    """One row per child entry of ``kind``; ``child_pos`` is its position.

    ``elements`` must carry the element struct ``e``; a missing, null or
    non-array child array gives no rows.
    """
    key = CHILD_KINDS[kind]
    return elements.select(
        *keep,
        F.col("e").getField("id").alias("entity_id"),
        F.posexplode(F.col("e").getField(key)).alias("child_pos", "c"),
    )


def explode_all_children(elements: DataFrame, keep: list[str]) -> DataFrame:
    """One row per child entry of every kind in a single generator pass.

    Each kind's array is tagged with the kind and entry position and the
    arrays are concatenated, so the parsed pages are read once for all
    kinds (a union of per-kind explodes would parse them once per kind).
    Rows carry ``kind``, ``entity_id``, ``child_pos`` and the entry ``c``.
    """
    e = F.col("e")

    def tagger(kind: str):
        return lambda c, i: F.struct(F.lit(kind).alias("kind"), i.alias("child_pos"), c.alias("c"))

    tagged = [
        F.transform(F.coalesce(e.getField(key), F.array()), tagger(kind))
        for kind, key in CHILD_KINDS.items()
    ]
    rows = elements.select(*keep, e.getField("id").alias("entity_id"), F.explode(F.concat(*tagged)).alias("_k"))
    return rows.select(
        *keep, "entity_id", F.col("_k.kind").alias("kind"), F.col("_k.child_pos").alias("child_pos"),
        F.col("_k.c").alias("c"),
    )


def parse_objects(pages: DataFrame, ddl: str = PAGE_DDL) -> DataFrame:
    """``parse_pages`` for pages that must all be JSON objects; reading any other page is an error."""
    parsed = parse_pages(pages, ddl)
    where = F.concat(F.lit("page is not a JSON object: "), F.col("snapshot_id"), F.lit("/"), F.col("part_no"))
    return parsed.withColumn("items", F.when(F.col("is_object"), F.col("items")).otherwise(F.raise_error(where)))


def flatten_entities(pages: DataFrame) -> DataFrame:
    """snapshot_id, part_no, pos, id, name, tier, category for every element."""
    parsed = parse_objects(pages, VERSION_DDL)
    return explode_elements(parsed, ["snapshot_id", "part_no"]).select(
        "snapshot_id", "part_no", F.col("pos").cast("int").alias("pos"), *entity_columns()
    )


def flatten_children(pages: DataFrame, kind: str) -> DataFrame:
    """snapshot_id, part_no, pos, child_pos, id, entity_id, name, description."""
    elements = explode_elements(parse_objects(pages), ["snapshot_id", "part_no"])
    rows = explode_children(elements, kind, ["snapshot_id", "part_no", "pos"])
    c = F.col("c")
    return rows.select(
        "snapshot_id",
        "part_no",
        F.col("pos").cast("int").alias("pos"),
        F.col("child_pos").cast("int").alias("child_pos"),
        c.getField("id").alias("id"),
        "entity_id",
        c.getField("name").alias("name"),
        c.getField("description").alias("description"),
    )


def column_violations(pages: DataFrame, limit: int = NAME_LIMIT, parsed: DataFrame | None = None) -> DataFrame:
    """Every NOT NULL and length violation of the given (distinct) pages.

    kind is 'page', 'entity', 'power' or 'gadget'; action is 'fail' for pages
    and entities (they reject a load) and 'coerce' for children. ``parsed``
    may carry the pages already parsed (``is_object`` and ``items``).
    """
    parsed = parse_pages(pages, RULES_DDL) if parsed is None else parsed
    kind_of = "array<struct<kind: string, pos: int, child_pos: int, rule: string, action: string>>"
    none = F.array().cast(kind_of)

    def broken(kind: str, entry: Column, pos: Column, child_pos: Column, action: str) -> Column:
        row = lambda rule: F.struct(F.lit(kind), pos.cast("int"), child_pos.cast("int"), rule, F.lit(action))
        return F.transform(entry_rules(entry, limit), row).cast(kind_of)

    def in_child(kind: str, pos: Column) -> Callable[[Column, Column], Column]:
        return lambda c, k: broken(kind, c, pos, k, "coerce")

    def in_element(e: Column, pos: Column) -> Column:
        found = [broken("entity", e, pos, F.lit(None), "fail")]
        for kind, key in CHILD_KINDS.items():
            found.append(F.coalesce(F.flatten(F.transform(e[key], in_child(kind, pos))), none))
        return F.concat(*found)

    # One array for each page, so that a page is parsed once for all kinds of violations.
    page = F.array(F.struct(F.lit("page"), F.lit(None), F.lit(None), F.lit("not_object"), F.lit("fail"))).cast(kind_of)
    found = F.when(~F.col("is_object"), page).otherwise(F.coalesce(F.flatten(F.transform("items", in_element)), none))
    rows = parsed.select("snapshot_id", "part_no", F.inline(found))
    return rows.select("kind", "snapshot_id", "part_no", "pos", "child_pos", "rule", "action")


def snapshot_verdicts(parsed: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """Per snapshot: ``loadable`` and the first reason it is not.

    ``parsed`` holds distinct pages with ``is_object`` and ``items``. A
    snapshot loads when every page is an object and no element breaks a
    rule. The result has one small row per snapshot.
    """
    per_page = parsed.select(
        "snapshot_id",
        F.col("is_object"),
        count_bad_elements(F.col("items"), limit).alias("bad"),
    )
    agg = per_page.groupBy("snapshot_id").agg(
        F.bool_and("is_object").alias("all_objects"),
        F.sum("bad").alias("bad_elements"),
    )
    reason = (
        F.when(~F.col("all_objects"), F.lit("page is not a JSON object"))
        .when(F.col("bad_elements") > 0, F.lit("element with missing id or bad name"))
    )
    return agg.select(
        "snapshot_id",
        (F.col("all_objects") & (F.col("bad_elements") == 0)).alias("loadable"),
        reason.alias("reason"),
    )

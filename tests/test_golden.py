"""Two small made-up snapshots whose merged silver and gold results were worked out by hand."""

import datetime
import json

from pyspark.sql import functions as F

from strata.operators import gold, merge
from strata.plans import silver

from .compare import rows_of
from .test_history import same

T1 = datetime.datetime(2024, 1, 1)
T2 = datetime.datetime(2024, 1, 2)

# Made-up catalogue pages for the test.
SNAP1 = {"list": [
    {"id": 1, "name": "Ada", "rarity": {"name": "Common"}, "class": {"name": "Tank"},
     "starPowers": [{"id": 11, "name": "Flare", "description": "v1"}, {"id": 12, "name": "Arc"}],
     "gadgets": [{"id": 21, "name": "Hook"}, {"id": 22, "name": "Dash"}]},
    {"id": 2, "name": "bo", "rarity": {"name": "Rare"}, "class": {"name": "Tank"},
     "starPowers": [{"id": 13, "name": "Wall"}]},
    {"id": 3, "name": "Cy", "rarity": {"name": "Epic"}, "class": {"name": "Support"},
     "gadgets": [{"id": 23, "name": "Heal"}]},
    {"id": 4, "name": "Dee", "rarity": {"name": "Mythic"}, "class": {"name": "Support"}},
]}
SNAP2 = {"list": [
    {"id": 1, "name": "Ada", "rarity": {"name": "Common"}, "class": {"name": "Tank"},
     "starPowers": [{"id": 11, "name": "Flare II", "description": "v2"}, {"id": 14, "name": "Bolt"}],
     "gadgets": []},
    {"id": 2, "name": "bo", "rarity": {"name": "Common"}, "class": {"name": "Tank"}},
    {"id": 4, "name": "Dee", "rarity": {"name": "Mythic"}},
    {"id": 5, "name": "Eve-old", "rarity": {"name": "Rare"}, "class": {"name": "Tank"},
     "gadgets": [{"id": 21, "name": "Stolen"}, {"id": 24, "name": "Net"}]},
    {"id": 5, "name": "Eve", "rarity": {"name": "Chromatic"}, "class": {"name": "Unknown"},
     "gadgets": [{"id": 24, "name": "Net II"}, {"id": 25, "name": "Mine"}]},
    {"id": 6, "name": "Zed", "class": {"name": "Tank"}, "extra": True},
    {"id": 7, "name": "Émi", "rarity": {"name": "Ultra Legendary"}, "class": {"name": "Tank"},
     "starPowers": [{"id": 21, "name": "Echo"}]},
]}


def docs(spark):
    return spark.createDataFrame(
        [(1, 0, "feed", T1, json.dumps(SNAP1), None), (2, 0, "feed", T2, json.dumps(SNAP2), None)],
        "snapshot_id bigint, part_no int, source string, extracted_at timestamp_ntz, payload string, created_at timestamp_ntz",
    )


def test_two_loads_give_the_worked_silver_tables(spark):
    merged, kids, skipped = silver.replay(docs(spark))
    same(rows_of(merged.select(*merge.ENTITY_COLUMNS)), [
        (1, "Ada", "Common", "Tank", T1, T1),
        (2, "bo", "Common", "Tank", T1, T2),
        (3, "Cy", "Epic", "Support", T1, T1),
        (4, "Dee", "Mythic", None, T1, T2),
        (5, "Eve", "Chromatic", "Unknown", T2, T2),
        (6, "Zed", None, "Tank", T2, T2),
        (7, "Émi", "Ultra Legendary", "Tank", T2, T2),
    ])
    same(rows_of(kids["power"].select("id", "entity_id", "name", "description", "created_at")), [
        (11, 1, "Flare", "v1", T1), (12, 1, "Arc", None, T1), (13, 2, "Wall", None, T1),
        (14, 1, "Bolt", None, T2), (21, 7, "Echo", None, T2),
    ])
    same(rows_of(kids["gadget"].select("id", "entity_id", "name", "created_at")), [
        (21, 1, "Hook", T1), (22, 1, "Dash", T1), (23, 3, "Heal", T1), (24, 5, "Net", T2), (25, 5, "Mine", T2),
    ])
    assert skipped.count() == 0


def test_gold_on_the_worked_tables(spark):
    d = docs(spark)
    e, kids, _ = silver.replay(d)
    stats = gold.order_by_measure(gold.entity_statistics(e, kids["power"], kids["gadget"]), "total_children")
    assert [(r["name"], r["power_count"], r["gadget_count"], r["total_children"]) for r in stats.collect()] == [
        ("Ada", 3, 2, 5), ("Eve", 0, 2, 2), ("bo", 1, 0, 1), ("Cy", 0, 1, 1), ("Émi", 1, 0, 1),
        ("Dee", 0, 0, 0), ("Zed", 0, 0, 0),
    ]
    assert rows_of(gold.summary(spark, e, kids["power"], kids["gadget"], d)) == [(7, 5, 5, 3, 5, T2)]
    assert rows_of(gold.category_distribution(e)) == [("Tank", 4, 57.14), ("Support", 1, 14.29), ("Unknown", 1, 14.29)]
    assert rows_of(gold.by_category(e)) == [
        ("Tank", 4, "Ada, bo, Émi, Zed"), ("Support", 1, "Cy"), ("Unknown", 1, "Eve"), ("Unknown", 1, "Dee"),
    ]
    ids = spark.createDataFrame([(1,)], "entity_id bigint")
    kept, left = merge.cascade_delete(e, kids, ids)
    assert kept.count() == 6
    assert sorted(r["id"] for r in left["power"].collect()) == [13, 21]
    assert sorted(r["id"] for r in left["gadget"].collect()) == [23, 24, 25]


def test_categories_fold_case_accents_and_trailing_spaces(spark):
    # Made-up spellings of one category and one long-tail percentage case.
    rows = [(i, f"n{i}", None, c) for i, c in enumerate(["Tank", "TÂNK", "tank "])]
    e = spark.createDataFrame(rows, "id bigint, name string, tier string, category string")
    assert rows_of(gold.by_category(e).select("category", "entity_count")) == [("Tank", 3)]
    big = spark.range(20000).select(
        F.col("id"), F.lit("x").alias("name"), F.lit(None).cast("string").alias("tier"),
        F.when(F.col("id") < 201, F.lit("Rare")).otherwise(F.lit("Other")).alias("category"),
    )
    pct = {r["category"]: r["percentage"] for r in gold.category_distribution(big).collect()}
    assert pct["Rare"] == 1.01

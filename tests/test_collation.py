"""Grouping and sorting by a chosen collation, on rows made up for the test."""

import pytest

from strata.operators import gold

ROWS = [(1, "Bob", "Tank"), (2, "alma", "tank"), (3, "Álma", "TANK "), (4, "Zed", "Tänk"), (5, None, "tank"), (6, "Cleo", None)]


@pytest.fixture(scope="module")
def entities(spark):
    return spark.createDataFrame([(*x, x[2]) for x in ROWS], "id long, name string, category string, tier string")


@pytest.mark.parametrize(
    "collation, groups",
    [
        (None, {("TANK ", 5), ("Unknown", 1)}),
        ("UNICODE_CI_AI_RTRIM", {("TANK ", 5), ("Unknown", 1)}),
        ("UTF8_BINARY", {("Tank", 1), ("tank", 2), ("TANK ", 1), ("Tänk", 1), ("Unknown", 1)}),
        ("UTF8_LCASE", {("Tank", 3), ("TANK ", 1), ("Tänk", 1), ("Unknown", 1)}),
    ],
)
@pytest.mark.parametrize("max_items", [None, 10])
def test_groups_follow_the_collation(entities, collation, groups, max_items):
    rows = gold.by_category(entities, max_items=max_items, collation=collation).collect()
    assert {(r["category"], r["entity_count"]) for r in rows} == groups and len(rows) == len(groups)
    shares = {(r["category"], r["count"]) for r in gold.category_distribution(entities, collation).collect()}
    assert shares == groups - {("Unknown", 1)}


def test_names_are_sorted_by_the_collation(entities):
    def names(collation, max_items=None):
        return gold.by_tier(entities.withColumn("tier", gold.F.lit("one")), max_items=max_items, collation=collation).first()["members"]

    assert names(None) == names("UNICODE_CI_AI_RTRIM") == "alma, Álma, Bob, Cleo, Zed"
    assert names("UTF8_BINARY") == names("UTF8_BINARY", 9) == "Bob, Cleo, Zed, alma, Álma"
    assert names("UTF8_BINARY", 2) == "Bob, Cleo"

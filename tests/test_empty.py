"""Empty inputs give typed results: one summary row with zero counts, NULL ratios and quantiles."""

import datetime
import json

import pytest

from strata.operators import gold, reports, sketches
from strata.plans import silver
from strata.sources.tables import create_layers, empty_layers, read_table


def test_empty_layers_summary_and_ratios(spark):
    t = empty_layers(spark)
    s = gold.summary(spark, t["heroes"], t["hero_powers"], t["hero_gadgets"], t["snapshot_docs"])
    assert [tuple(r) for r in gold.with_ratios(s).collect()] == [(0, 0, 0, 0, 0, None, None, None)]
    stats = gold.entity_statistics(t["heroes"], t["hero_powers"], t["hero_gadgets"])
    assert [tuple(r) for r in reports.complete_sets(stats).collect()] == [(0, 0)]
    assert sorted(tuple(r) for r in sketches.children_quantiles(stats).collect()) == [(0.5, None), (0.9, None), (0.99, None)]
    assert gold.by_category(t["heroes"]).count() == 0
    assert reports.top_k(stats, 10).count() == 0


def test_new_feed_starts_from_empty_tables(spark, tmp_path):
    root = str(tmp_path / "feed")
    create_layers(spark, root)
    with pytest.raises(LookupError):
        silver.silver_load(spark, root)
    # Made-up first page of a new feed.
    page = json.dumps({"list": [{"id": 1, "name": "Ada", "starPowers": [{"id": 5, "name": "Arc"}]}]})
    docs = spark.createDataFrame(
        [(1, 0, "feed", datetime.datetime(2024, 1, 1), page, None)], read_table(spark, root, "snapshot_docs").schema
    )
    docs.write.mode("append").parquet(f"{root}/snapshot_docs.parquet")
    heroes = silver.silver_load(spark, root).collect()
    assert [(r["id"], r["name"], r["created_at"]) for r in heroes] == [(1, "Ada", datetime.datetime(2024, 1, 1))]

"""K-d tree shards: near-equal bytes, whole tables, hot values, odd rows."""

from collections import Counter, defaultdict

import pytest

from strata.llm.sharding import document_shards, kd_tree_shards
from tests.llm.helpers import documents, folder, words


def test_shards_hold_near_equal_bytes_and_number_their_rows(spark):
    texts = {k: words(k, 5 + k % 40) for k in range(3000)} | {5000: None, 5001: "", 5002: "é" * 10}
    rows = document_shards(spark, folder(documents=documents(spark, texts))).collect()
    assert {r["doc_id"] for r in rows} == set(texts) and len(rows) == len(texts)
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1 for r in rows)
    held, slots = Counter(), defaultdict(list)
    for r in rows:
        held[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(held) == set(range(16))
    mean = sum(held.values()) / 16
    assert max(held.values()) - min(held.values()) < 0.05 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rows_that_share_all_metadata_are_still_split(spark):
    rows = spark.range(4000).selectExpr("id", "10L as size", "'hot' as source", "cast(null as double) as score")
    dealt = kd_tree_shards(rows, "id", "size", ["source", "score"], target_bytes=10_000)
    counts = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) < 50


def test_like_metadata_stays_together(spark):
    rows = spark.range(8000).selectExpr("id", "1L as size", "id % 4 as year")
    dealt = kd_tree_shards(rows, "id", "size", ["year"], shards=4)
    assert dealt.select("shard", "year").distinct().count() <= 8


@pytest.mark.parametrize("texts", [{}, {7: None}, {1: "a", 2: "a"}])
def test_few_or_no_rows(spark, texts):
    rows = document_shards(spark, folder(documents=documents(spark, texts))).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)


def test_repeated_and_null_ids_keep_every_row(spark):
    texts = [(None, "x y"), (None, None), (3, "same"), (3, "same")]
    rows = document_shards(spark, folder(documents=documents(spark, texts))).collect()
    assert len(rows) == 4 and len({(r["shard"], r["slot"]) for r in rows}) == 4


def test_any_column_names_stay(spark):
    names = ["node", "dim", "cut", "second", "low", "width", "goal", "bin", "_node", "_at"]
    rows = spark.range(500).selectExpr("id", "10L as size", "id % 7 as source", *[f"id + {k} as {n}" for k, n in enumerate(names)])
    dealt = kd_tree_shards(rows, "id", "size", ["source", "node"], shards=4)
    assert dealt.columns == [*rows.columns, "shard"]
    assert dealt.drop("shard").exceptAll(rows).count() == 0 and dealt.count() == 500

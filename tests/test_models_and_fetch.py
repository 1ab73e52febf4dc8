"""Models on made-up rows with known answers, and fetching from file URIs."""

import datetime
import json

from pyspark.sql import functions as F

from strata.operators import models
from strata.plans.landing import source_fetch_json
from strata.sources import fetch, landing

from .compare import rows_of


def made_up_stats(spark, n=240):
    # Made-up entities for the test: tier follows category, counts follow tier.
    rows = []
    for i in range(n):
        cat, tier, p = [("Tank", "Epic", 3), ("Support", "Rare", 1), ("Sniper", "Mythic", 5)][i % 3]
        rows.append((i, f"name{i}", tier, cat, p, (i % 2) + 1))
    return spark.createDataFrame(
        rows, "id bigint, name string, tier string, category string, power_count bigint, gadget_count bigint"
    ).withColumn("total_children", F.col("power_count") + F.col("gadget_count"))


def test_imputed_tiers_match_held_out_truth(spark):
    stats = made_up_stats(spark)
    truth = {r["id"]: r["tier"] for r in stats.collect()}
    held = stats.withColumn("tier", F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.col("tier")))
    got = models.impute_tier(held).collect()
    assert len(got) == len([i for i in truth if i % 10 == 0])
    right = sum(1 for r in got if r["predicted_tier"] == truth[r["id"]])
    assert right / len(got) >= 0.9


def test_kit_clusters_recover_separated_groups(spark):
    # Made-up kits: two groups far apart in counts, one odd row with NULL tier and category.
    rows = [(i, f"a{i}", "Rare", "Tank", 0, 0) for i in range(20)]
    rows += [(100 + i, f"b{i}", "Rare", "Tank", 40, 40) for i in range(20)]
    stats = spark.createDataFrame(
        rows, "id bigint, name string, tier string, category string, power_count bigint, gadget_count bigint"
    ).withColumn("total_children", F.col("power_count") + F.col("gadget_count"))
    got = {r["id"]: r["cluster"] for r in models.cluster_kits(stats, k=2).collect()}
    assert len({got[i] for i in range(20)}) == 1
    assert len({got[100 + i] for i in range(20)}) == 1
    assert got[0] != got[100]


def test_fetch_from_file_uris_feeds_ingest(spark, tmp_path):
    good = tmp_path / "p0.json"
    good.write_text(json.dumps({"list": [{"id": 1, "name": "Ada"}]}))
    # Made-up broken page for the test: truncated JSON.
    bad = tmp_path / "p1.json"
    bad.write_text('{"list": [')
    reqs = spark.createDataFrame(
        [
            (1, 7, "src", good.as_uri(), 0, 1),
            (2, 7, "src", bad.as_uri(), 1, 1),
            (3, 8, "src", good.as_uri(), 0, 1),
            (4, 8, "src", (tmp_path / "missing.json").as_uri(), 1, 1),
        ],
        "fetch_id bigint, round_id bigint, source string, uri string, page_no int, attempt int",
    )
    rows = fetch.fetch_landing_rows(reqs)
    got = {r["fetch_id"]: (r["http_status"], r["body"]) for r in rows.collect()}
    assert got[1][0] == 200 and json.loads(got[1][1])["list"][0]["name"] == "Ada"
    assert got[4][0] is None
    empty = spark.createDataFrame([], "snapshot_id bigint, part_no int")
    complete = landing.complete_round_pages(rows, empty)
    assert rows_of(complete.select("snapshot_id").distinct()) == []
    retry = spark.createDataFrame(
        [(5, 7, "src", good.as_uri(), 1, 2)],
        "fetch_id bigint, round_id bigint, source string, uri string, page_no int, attempt int",
    )
    both = rows.unionByName(fetch.fetch_landing_rows(retry))
    done = landing.complete_round_pages(both, empty)
    assert sorted(rows_of(done.select("snapshot_id", "part_no"))) == [(7, 0), (7, 1)]


def test_each_request_is_fetched_once_and_failures_are_rows(spark, tmp_path):
    # Made-up URIs: pages in the URI itself, content that isn't UTF-8, and URIs that give nothing.
    uris = {
        1: ("data:application/json,%7B%22list%22%3A%5B%5D%7D", (200, "application/json", '{"list":[]}')),
        2: ("data:Text/HTML;charset=utf-8;base64,PGI+IA==", (200, "text/html", "<b> ")),
        3: ("data:application/json;base64,/w==", (200, "application/json", None)),
        4: ("no-scheme/page", (None, None, None)),
        5: ("http://[broken/", (None, None, None)),
        6: (f"file://{tmp_path}/missing.json", (None, None, None)),
    }
    at = datetime.datetime(2024, 7, 1)
    rows = [(k, 9, "s", k, 1, uri, at) for k, (uri, _) in uris.items()]
    columns = "request_id long, round_id long, source string, page_no int, attempt int, uri string, requested_at timestamp_ntz"
    spark.createDataFrame(rows + rows[:2], columns).write.parquet(str(tmp_path / "in" / "crawl_requests.parquet"))
    for _ in range(2):
        got = source_fetch_json(spark, str(tmp_path / "in")).collect()
        assert len(got) == len(uris) and all(r["requested_at"] == at for r in got)
        assert {r["fetch_id"]: (r["http_status"], r["content_type"], r["body"]) for r in got} == {k: x for k, (_, x) in uris.items()}

"""Physical plan checks: pushdown, pruning, no Python in the hot path, top-k without a global sort."""

import contextlib
import io

import pytest

from strata.plans import gold, silver
from strata.plans.catalog import JOBS
from strata.sources.tables import read_table


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_top_k_is_a_per_partition_top_k(spark, root):
    plan = formatted(gold.gold_top10(spark, root))
    assert "TakeOrderedAndProject" in plan


def test_latest_snapshot_filter_reaches_the_scan(spark, root):
    plan = formatted(silver.bronze_latest_snapshot(spark, root))
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in plan


def test_gold_jobs_read_only_the_columns_they_use(spark, root):
    plan = formatted(gold.gold_by_category(spark, root))
    assert "ReadSchema: struct<name:string,category:string>" in plan


def test_statistics_do_not_multiply_children(spark, root):
    plan = formatted(gold.gold_entity_statistics(spark, root))
    assert "Expand" not in plan


@pytest.mark.parametrize(
    "name",
    [n for n in sorted(JOBS) if not n.startswith(("stream_", "impute", "cluster")) and n not in {
        "gold_refresh_tables", "gold_register_views", "refresh_all_layers", "ingest_landed_fetches",
        "silver_load", "silver_replay_history", "silver_catch_up", "silver_cascade_delete",
        "child_id_reuse_components", "snapshot_entity_changes",
    }],
)
def test_no_python_evaluation(spark, root, name):
    plan = formatted(JOBS[name](spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, name


def test_payload_is_not_read_by_metadata_jobs(spark, root):
    plan = formatted(JOBS["source_freshness"](spark, root))
    assert "payload" not in plan.split("ReadSchema")[1].split("\n")[0]
    docs = read_table(spark, root, "snapshot_docs")
    assert docs is not None

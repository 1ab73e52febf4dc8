"""The published catalogue: equal to the jobs, usable in a later session, following changed tables."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from strata.functions.text import accent_case_key
from strata.plans.catalog import JOBS
from strata.plans.published import VIEWS, open_catalog, publish_catalog, rebuild_catalog, relation_sizes, reset_catalog
from strata.plans.silver import store_for
from strata.session import warehouse_root
from tests.compare import rows_of, sort_key

LATER = """
import json, sys
from pyspark.sql import SparkSession
from strata.plans.published import open_catalog
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.strata.warehouse", sys.argv[1]).config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate())
open_catalog(spark)
names = [r.tableName for r in spark.sql("SHOW TABLES IN strata").collect()]
sizes = {n: spark.sql(f"SELECT count(*) FROM strata.{n}").first()[0] for n in names}
joined = spark.sql("SELECT count(*) FROM strata.heroes h JOIN strata.gold_entity_statistics s ON s.id = h.id").first()[0]
print("RESULT " + json.dumps([sizes, joined]))
"""


@pytest.fixture(scope="module")
def root(spark, data_dir, tmp_path_factory):
    """The tables as folders, which can be added to."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("snapshot_docs", "heroes", "hero_powers", "hero_gadgets"):
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


def test_views_equal_the_jobs(spark, root):
    sizes = {r["name"]: r["row_count"] for r in JOBS["publish_layer_catalog"](spark, root).collect()}
    assert len(sizes) == 12
    for name in VIEWS:
        job, view = JOBS[name](spark, root), spark.table(f"strata.{name}")
        assert view.columns == job.columns and [f.dataType for f in view.schema] == [f.dataType for f in job.schema]
        assert sorted(rows_of(view), key=sort_key) == sorted(rows_of(job), key=sort_key)
        assert sizes[name] == job.count()


def test_a_later_session_finds_all_names(spark, root, tmp_path):
    expected = {r["name"]: r["row_count"] for r in JOBS["publish_layer_catalog"](spark, root).collect()}
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(p or os.getcwd() for p in sys.path)}
    out = subprocess.run([sys.executable, "-c", LATER, warehouse_root(spark), str(tmp_path)], env=env, capture_output=True, text=True, timeout=300)
    assert "RESULT " in out.stdout, out.stderr[-2000:]
    sizes, joined = json.loads(out.stdout.split("RESULT ")[1].splitlines()[0])
    assert sizes == expected and joined == expected["heroes"]


def test_views_follow_changed_tables(spark, root):
    JOBS["publish_layer_catalog"](spark, root)
    before = spark.table("strata.gold_summary").first()["total_entities"]
    spark.sql("INSERT INTO strata.heroes SELECT -id, 'Éa', 'Brand New', category, created_at, updated_at FROM strata.heroes LIMIT 1")
    assert spark.table("strata.gold_summary").first()["total_entities"] == before + 1
    assert spark.sql("SELECT entity_count FROM strata.gold_by_tier WHERE tier = 'Brand New'").first()[0] == 1


def test_functions_equal_the_columns(spark, root):
    JOBS["publish_layer_catalog"](spark, root)
    values = ["Scoût ", "Ünï", "한국어", "한", "ø ﬁ", "", None, "Á'\\", "İI"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(F.expr("strata.plain(v)").alias("sql"), accent_case_key("v").alias("column"))
    assert all(r["sql"] == r["column"] for r in rows.collect())


def test_rebuild_and_reset(spark, root):
    first = {r["name"]: r for r in JOBS["rebuild_layer_catalog"](spark, root).collect()}
    assert first["heroes"]["rows_after"] == JOBS["silver_replay_history"](spark, root).count()
    assert first["snapshot_docs"]["rows_before"] == first["snapshot_docs"]["rows_after"]
    store = store_for(spark, "rebuild_layer_catalog", root)
    again = rebuild_catalog(spark, store, f"{root}/snapshot_docs.parquet").collect()
    assert [r["rows_before"] for r in again] == [r["rows_after"] for r in again] and len(again) == 12
    reset_catalog(spark, store)
    sizes = {r["name"]: r["row_count"] for r in relation_sizes(spark).collect()}
    assert sizes.pop("gold_summary") == 1 and set(sizes.values()) == {0}
    open_catalog(spark)


def test_a_table_with_rows_of_its_own_is_left_alone(spark, root):
    spark.sql("CREATE DATABASE IF NOT EXISTS taken")
    spark.range(3).write.mode("overwrite").saveAsTable("taken.heroes")
    with pytest.raises(ValueError):
        publish_catalog(spark, {"heroes": f"{root}/heroes.parquet"}, "taken")
    assert spark.table("taken.heroes").count() == 3

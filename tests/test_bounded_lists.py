"""Bounded member lists: the first names of the full list, exact counts, and a cut before the shuffle."""

import pytest
from pyspark.sql import functions as F

from strata.operators import gold
from strata.plans.catalog import JOBS


@pytest.mark.parametrize(
    "job, names", [("gold_by_category", "members"), ("gold_by_tier", "members"), ("gold_powers_per_entity", "power_names"), ("gold_gadgets_per_entity", "gadget_names")]
)
def test_bounded_lists_begin_the_full_ones(spark, data_dir, job, names):
    root = f"{data_dir}/sf0.01"
    cut = F.array_join(F.slice(F.split(names, ", "), 1, 2), ", ")
    full = JOBS[job](spark, root).withColumn(names, cut)
    bounded = JOBS[job](spark, root, max_items=2)
    assert bounded.columns == full.columns and bounded.count() == full.count()
    assert bounded.exceptAll(full).count() == 0


def test_groups_are_cut_before_the_shuffle(spark, data_dir):
    heroes = spark.read.parquet(f"{data_dir}/sf0.01/heroes.parquet")
    plan = gold.by_category(heroes, max_items=3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan

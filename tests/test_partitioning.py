"""Results do not depend on the number of shuffle partitions."""

import pytest

from strata.plans.catalog import JOBS

from .compare import rows_of, sort_key

NAMES = [
    "gold_by_category", "gold_top10", "gold_mean_by_tier_category", "silver_upsert_entities",
    "snapshot_entity_changes", "entity_version_history", "bronze_field_inventory", "child_renames",
]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_for_any_partition_count(spark, data_dir, name):
    root = f"{data_dir}/odd"
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(rows_of(JOBS[name](spark, root)), key=sort_key))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]

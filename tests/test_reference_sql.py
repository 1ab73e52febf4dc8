"""Every job that has reference SQL returns the same rows as DuckDB."""

import pytest

from strata.plans import catalog
from strata.plans import sql as reference

from .compare import assert_same_rows


@pytest.mark.parametrize("name", reference.available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = catalog.JOBS[name](spark, root)
    assert_same_rows(df, reference.load(name), root)

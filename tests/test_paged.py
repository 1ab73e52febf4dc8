"""Paged addresses read as a table; the pages are files and data URIs made up for the test, so no port is opened."""

import pytest

from strata.sources.paged import JsonPages


@pytest.fixture(scope="module")
def pages(spark):
    spark.dataSource.register(JsonPages)
    return lambda address, **options: spark.read.format("json_pages").options(**options).load(address)


def test_each_page_is_a_row_and_missing_ones_are_too(pages, tmp_path):
    for k in (3, 4, 6, 7):
        (tmp_path / f"{k}.json").write_text(f'{{"page": {k}}}')
    found = pages(f"file://{tmp_path}/{{page}}.json", first=3, last=7, pagesPerTask=2)
    assert found.rdd.getNumPartitions() == 3
    rows = {r["page_no"]: (r["http_status"], r["body"]) for r in found.collect()}
    assert rows == {k: (200, f'{{"page": {k}}}') for k in (3, 4, 6, 7)} | {5: (None, None)}


def test_sql_over_pages(pages, spark):
    pages("data:application/json,%7B%22n%22:{page}%7D", last=30).createOrReplaceTempView("made_up_pages")
    total = spark.sql("SELECT sum(get_json_object(body, '$.n')) AS n, count(DISTINCT uri) AS uris FROM made_up_pages").first()
    assert (total["n"], total["uris"]) == (465, 30)


def test_odd_ranges_and_addresses(pages):
    assert pages("data:,{page}", first=5, last=4).count() == 0
    assert [tuple(r)[2:] for r in pages("nowhere:{page}").collect()] == [(None, None, None)]
    with pytest.raises(Exception, match="must hold"):
        pages("data:,same", last=3).count()

"""Benchmark leaks: planted copies and edits, clean documents, and the alignment itself."""

import random

import numpy as np
import pytest

from strata.llm.decontamination import align, benchmark_leaks, document_benchmark_leaks, seed_runs, without_leaks
from tests.llm.helpers import documents, folder, words

ITEMS = "item_id long, text string"


def plain_score(passage, item):
    """Smith-Waterman cell by cell."""
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_plain_table():
    pick = np.random.default_rng(1)
    for _ in range(200):
        passage, item = pick.integers(0, 6, pick.integers(0, 30)), pick.integers(0, 6, pick.integers(1, 12))
        score, end = align(passage, item)
        assert score == plain_score(passage.tolist(), item.tolist())
        assert plain_score(passage[:end].tolist(), item.tolist()) == score


@pytest.fixture(scope="module")
def corpus():
    items = {k: words(k, 15 + k % 30) for k in range(40)} | {90: None, 91: "", 92: "w1 w2"}
    texts, held = {k: words(500 + k, 200) for k in range(300)}, {}
    for k in range(0, 300, 3):
        item = k % 40
        copy = items[item].split()
        for at in range(k % 7, len(copy), 7):  # one word in seven is changed
            copy[at] = random.Random(k + at).choice(["zz", copy[at].upper() + ","])
        texts[k] = f"{words(3000 + k, 30)} {' '.join(copy)} {words(4000 + k, 30)}"
        held[k] = item
    for k in range(400, 600):  # one passage that many documents share
        texts[k], held[k] = f"{words(3000 + k, 20)} {items[5]}", 5
    return items, texts | {1000: None, 1001: "", 1002: "w1"}, held


def test_planted_items_are_found_and_clean_documents_are_not(spark, corpus):
    items, texts, held = corpus
    root = folder(documents=documents(spark, texts), benchmark=spark.createDataFrame(list(items.items()), ITEMS))
    rows = document_benchmark_leaks(spark, root).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == sorted(held.items())
    for r in rows:
        if r["doc_id"] >= 400:
            assert (r["score"], r["first_word"], r["end_word"]) == (1.0, 20, 20 + len(items[5].split()))


def test_edited_copy_is_found_beside_whole_copies(spark):
    item = [f"w{k}" for k in range(20)]
    edited = " ".join("zz" if k % 5 == 4 else w for k, w in enumerate(item))  # one word in five is changed
    texts = {1: edited} | {k: f"{words(k, 30)} {' '.join(item)}" for k in (2, 3)} | {4: words(4, 200)}
    rows = benchmark_leaks(documents(spark, texts), spark.createDataFrame([(7, " ".join(item))], ITEMS)).collect()
    assert {r["id"]: r["score"] for r in rows} == {1: 0.65, 2: 1.0, 3: 1.0}


def test_filter_keeps_clean_rows_and_all_columns(spark, corpus):
    items, texts, held = corpus
    docs = documents(spark, [*texts.items(), (None, items[5]), (2, texts[2])]).withColumnRenamed("source", "item_text")
    kept = without_leaks(docs, spark.createDataFrame(list(items.items()), ITEMS))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(ids, key=lambda x: (x is None, x)) == sorted([*(set(texts) - set(held)), 2, None], key=lambda x: (x is None, x))


def test_empty_tables(spark):
    none = spark.createDataFrame([], ITEMS)
    assert benchmark_leaks(documents(spark, {1: words(1, 20)}), none).count() == 0
    assert benchmark_leaks(documents(spark, {}), spark.createDataFrame([(1, words(1, 20))], ITEMS)).count() == 0


def test_common_runs_are_seeds_only_where_rare_ones_are_few(spark):
    # Runs 1 to 3 are in all documents, runs 4 to 6 in one, run 7 in none.
    shared = spark.range(5000).selectExpr("id", "explode(array(1L, 2L, 3L)) AS run").union(spark.sql("SELECT 1L, explode(array(4L, 5L, 6L))"))
    items = {1: [1, 4, 5, 7], 2: [1, 2, 3, 4], 3: [2, 7]}
    runs = spark.createDataFrame([(i, 0, r) for i, found in items.items() for r in found], "item long, version long, run long")
    seeds = {(r["item"], r["run"]) for r in seed_runs(shared, runs, 5000).collect()}
    assert seeds == {(1, 4), (1, 5), (2, 1), (2, 2), (2, 3), (2, 4), (3, 2)}

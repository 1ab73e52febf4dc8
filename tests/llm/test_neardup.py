"""Near duplicates against a comparison of every pair."""

import random

import pytest

from strata.llm import neardup
from strata.llm.neardup import document_near_duplicates, near_duplicates
from tests.llm.helpers import documents, folder, words


def shingles(text, size):
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    size = min(size, len(tokens))
    return {tuple(tokens[k : k + size]) for k in range(len(tokens) - size + 1)} if tokens else set()


def brute(texts, size=2):
    sets = {k: shingles(t, size) for k, t in texts.items()}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in sets}


def edited(text, seed, edits):
    pick, tokens = random.Random(seed), text.split()
    for _ in range(edits):
        tokens[pick.randrange(len(tokens))] = f"x{pick.randrange(10**6)}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts():
    out = {k: words(k, 60) for k in range(100, 160)}
    for family in range(6):
        base = words(1000 + family, 80)
        out |= {200 + 20 * family + k: edited(base, k, k % 8) for k in range(20)}
    # A chain: each text shares enough with the next, the ends share little.
    line = words(77, 130).split()
    out |= {400 + k: " ".join(line[3 * k : 3 * k + 80]) for k in range(15)}
    return out | {1: None, 2: "", 3: " \n", 4: "one", 5: "ONE", 6: "one two", 7: "Two one", 8: "one one one"}


def test_groups_equal_those_of_all_pairs(spark, texts):
    rows = document_near_duplicates(spark, folder(documents=documents(spark, texts))).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_clusters_in_blocks_give_the_same_groups(spark, texts, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 4)
    rows = document_near_duplicates(spark, folder(documents=documents(spark, texts))).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute(texts)


def test_five_word_shingles_and_odd_ids(spark):
    base = words(9, 300)
    docs = documents(spark, [(9, base), (9, base), (None, base), (4, edited(base, 1, 3)), (8, words(10, 300))])
    rows = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs, "doc_id", "text").collect()}
    assert rows == {(9, 4, False), (None, 4, True), (4, 4, True), (8, 8, True)}


def test_no_rows(spark):
    assert document_near_duplicates(spark, folder(documents=documents(spark, {}))).count() == 0

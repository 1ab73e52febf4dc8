"""Deleted interpolation against plain counting loops, and its gain on held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import interpolation
from strata.llm.interpolation import document_likelihoods, mixture_weights
from tests.llm.helpers import documents, folder, words

WEIGHTS = [0.5, 0.3, 0.2]
END = "\n"


def tokens(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split() + [END]


def held_out(doc):
    return zlib.crc32(str(doc).encode()) % 7 == 2


def brute(texts):
    learnt = [tokens(t) for k, t in texts.items() if not held_out(k)]
    seen = Counter(w for t in learnt for w in t)
    pairs = Counter((a, b) for t in learnt for a, b in zip([END, *t], t))
    contexts = Counter(a for t in learnt for a in [END, *t[:-1]])
    total, known = sum(seen.values()), len(seen)
    out = {}
    for k, t in texts.items():
        t = tokens(t)
        base = sum(math.log10((seen[w] + 1) / (total + known + 1)) for w in t)
        score = sum(
            math.log10(0.5 * pairs[a, b] / max(contexts[a], 1) + 0.3 * seen[b] / total + 0.2 / (known + 1))
            for a, b in zip([END, *t], t)
        )
        out[k] = (held_out(k), len(t), sum(w in seen for w in t), total, pytest.approx(base), pytest.approx(score))
    return out


@pytest.fixture(scope="module")
def texts():
    out = {k: words(k % 50, 20 + k % 60, 300) for k in range(700)}  # some texts repeat
    out |= {k: words(k, 200, 50_000) for k in range(2000, 2100)}  # many rare words
    return out | {1000: None, 1001: "", 1002: "w1 W1 w1 " * 3000, 1003: "É é new-word", 1004: " \n"}


def test_scores_equal_those_of_plain_loops(spark, texts, monkeypatch):
    monkeypatch.setattr(interpolation, "mixture_weights", lambda *_: np.tile(WEIGHTS, (interpolation.BUCKETS, 1)))
    rows = document_likelihoods(spark, folder(documents=documents(spark, texts))).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == brute(texts) and len(rows) == len(texts)


def test_model_beats_word_counts_on_held_out_texts(spark):
    # Made-up text in which each word mostly decides the next one.
    texts = {k: " ".join(f"v{(k + 7 * n) % 97}" for n in range(60)) for k in range(400)}
    rows = document_likelihoods(spark, folder(documents=documents(spark, texts))).where("held_out").collect()
    assert rows and sum(r["score"] for r in rows) > 0.7 * sum(r["base_score"] for r in rows)


def test_weights_follow_the_better_estimate():
    # In bucket 5 the pair count explains the tokens, in bucket 9 only the word count does.
    cells = np.array([(5 * 1024 + 7) * 1024 + 7, (9 * 1024 + 0) * 1024 + 50])
    weights = mixture_weights(cells, np.array([1000, 1000]), 100_000, 5000)
    assert weights[5].argmax() == 0 and weights[9].argmax() == 1 and np.allclose(weights.sum(axis=1), 1)


def test_no_rows_and_repeated_rows(spark):
    assert document_likelihoods(spark, folder(documents=documents(spark, {}))).count() == 0
    twice = documents(spark, [(3, "a b"), (3, "a b"), (None, "a")])
    assert document_likelihoods(spark, folder(documents=twice)).count() == 3


def test_scores_stay_with_their_texts_when_files_are_split_anew(spark):
    texts = {k: words(k, k) for k in range(200)}
    rows = document_likelihoods(spark, folder(documents=documents(spark, texts).repartition(8)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert {r["doc_id"]: r["n_tokens"] for r in rows.collect()} == {k: k + 1 for k in texts}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_counting_writes_less_than_twice_the_text():
    # Made-up words, of which a few are very frequent.
    drawn = np.random.default_rng(1).zipf(1.3, (2000, 300)) % 50_000
    texts = pa.array([" ".join(f"{n:05}" for n in row) for row in drawn.tolist()])
    rows = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays(
        [rows.cast(pa.string()), texts, pa.array([n % 7 != 2 for n in range(len(texts))]), rows], names=["id", "text", "training", "row"]
    )
    blocks = list(interpolation._blocks(8)(iter([batch])))
    counted = list(interpolation._counted(iter(blocks)))
    joined = list(interpolation._joined(iter(counted)))
    assert sum(r["tokens"] for b in joined for r in b.to_pylist()) == 301 * sum(n % 7 != 2 for n in range(len(texts)))
    assert sum(b.nbytes for b in blocks + counted + joined) < 2 * texts.nbytes

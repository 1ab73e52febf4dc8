"""Drawn documents against a plain version that counts runs in dicts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strata.llm.resampling import InternTable, document_target_draw, resampled, runs_of
from tests.llm.helpers import documents, folder, words

# Made-up texts for this test.
ODD = [None, "", " .,!", "Ünï-cödé 12x A_b", "a a a a", "  x\x00y", "word " * 30_000, "x" * 50_000]


def features(text, longest):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[k : k + n]) for n in range(1, longest + 1) for k in range(len(found) - n + 1)]


def plain(docs, target, longest, buckets, seed, least, percent):
    place = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(place(f) for _, t in docs for f in features(t, longest)[1])
    t = Counter(place(f) for x in target for f in features(x, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for i, text in docs:
        found, runs = features(text, longest)
        weight = sum(gain(place(f)) for f in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(found)]
    fit = sorted((i for i in rows if rows[i][4] >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[: percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def test_draw_equals_the_plain_version(spark):
    docs = [(k, words(k, random.Random(k).randrange(1, 80), 300)) for k in range(600)] + [(1000 + k, t) for k, t in enumerate(ODD)]
    target = [words(k, 40, 50) for k in range(20)] + [None]
    bench = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    rows = document_target_draw(spark, folder(documents=documents(spark, docs), benchmark=bench)).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == plain(docs, target, 1, 10_000, 2024, 20, 10) and len(rows) == len(docs)
    rows = resampled(documents(spark, docs), bench, longest=3, buckets=50, seed=5, least_words=2, percent=50).collect()
    assert {r["id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows} == plain(docs, target, 3, 50, 5, 2, 50)


def test_runs_with_equal_hashes_stay_apart():
    runs = runs_of(["a b ab a", None, "b b"], 2)
    spelled = [runs.letters[a:b] for a, b in zip(runs.starts, runs.ends)]
    assert Counter(spelled) == Counter([b"a", b"b", b"ab", b"a", b"a b", b"b ab", b"ab a", b"b", b"b", b"b b"])
    table = InternTable(runs, 10, keys=np.zeros(len(spelled), np.uint64))
    assert len(set(zip(spelled, table.slots.tolist()))) == len(set(spelled)) == len(set(table.slots.tolist()))
    assert table.counts.sum() == len(spelled) and runs.per_text.tolist() == [7, 0, 3]


def test_repeated_and_missing_ids(spark):
    text = words(1, 30)
    docs = documents(spark, [(5, text), (5, text), (None, text), (None, None)]).withColumn("score", F.lit("x"))
    rows = resampled(docs, docs, percent=100).collect()
    assert sorted((r["id"] or 0, r["rank"] or 0) for r in rows) == [(0, 0), (0, 0), (5, 1), (5, 2)]
    assert resampled(documents(spark, {}), documents(spark, {})).count() == 0

"""The prefix tree against a plain one built in dicts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.prefixes import prefix_tree, turn_keys

TURNS = "conv_id long, turn int, role string, text string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], digest(n))
        for n, m in members.items()
    }


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations: a third is one and the same, many begin alike, some hold no turn."""
    pick = random.Random(seed)
    turn = lambda: (pick.choice(["user", "bot", ""]), pick.choice(["", "a", "b c", "ü d  e\n"]))
    opening = [turn() for _ in range(5)]
    out = {}
    for conv in pick.sample(range(10_000), count):
        kind = pick.random()
        cut = pick.randrange(6)
        out[conv] = opening * 2 if kind < 0.33 else opening[:cut] + [turn() for _ in range(pick.randrange(5))] if kind < 0.8 else [turn() for _ in range(pick.randrange(4))]
    return out


@pytest.mark.parametrize("share", [1, 3, 40, None])
def test_tree_equals_the_plain_one(spark, share):
    made = made_up(share or 0, 400)
    rows = [(c, k, *t) for c, turns in made.items() for k, t in enumerate(turns)]
    keys = turn_keys(spark.createDataFrame(rows, TURNS))
    known = spark.createDataFrame([(c,) for c in made], "conv_id long").select("conv_id", F.lit(None).cast("int").alias("turn"), F.lit(None).cast("string").alias("key"))
    found = [tuple(r) for r in prefix_tree(keys.union(known), share).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(made)


def test_odd_rows(spark):
    # Made-up turns: null turn numbers come first, null roles and texts are empty, equal numbers are ordered by key.
    rows = [(1, None, None, None), (1, 1, "user", "x y"), (2, 0, "", ""), (2, 5, "user", "x y"), (None, 0, "user", "x")]
    rows += [(3, 0, "us", "erx"), (4, 0, "user", "x")]
    found = {tuple(r) for r in prefix_tree(turn_keys(spark.createDataFrame(rows, TURNS).withColumn("key", F.lit(1)))).collect()}
    assert found == plain_tree({1: [("", ""), ("user", "x y")], 2: [("", ""), ("user", "x y")], 3: [("us", "erx")], 4: [("user", "x")]})
    assert prefix_tree(turn_keys(spark.createDataFrame([], TURNS))).count() == 0


def test_long_conversation(spark):
    rows = spark.range(20_000).selectExpr("id % 2 AS conv_id", "CAST(id AS INT) AS turn", "'user' AS role", "'a b' AS text")
    root = prefix_tree(turn_keys(rows)).where("depth = 0").collect()[0]
    assert tuple(root)[:7] == (0, 0, None, 2, 1, 1, 20_000)

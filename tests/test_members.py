"""Member lists of a large group built across many tasks equal a plain sort."""

import unicodedata

from strata.operators import gold

from .compare import rows_of


def _fold(s: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.category(ch).startswith("M")).lower()


def _expected(rows):
    groups = {}
    for _, name, _, cat in rows:
        key = None if cat is None else _fold(cat.rstrip(" "))
        g = groups.setdefault(key, {"raw": [], "names": []})
        g["raw"].append(cat)
        g["names"].append(name)
    out = []
    for key, g in groups.items():
        label = None if key is None else min(g["raw"])
        names = sorted((n for n in g["names"] if n is not None), key=lambda n: (_fold(n), n))
        out.append((label or "Unknown", len(g["raw"]), ", ".join(names), key is None))
    out.sort(key=lambda r: (-r[1], r[0], r[3]))
    return [r[:3] for r in out]


def test_hot_group_members_match_plain_sort(spark):
    # Made-up entities: one category holds most rows, with odd names mixed in.
    odd = ["", "Émile", "emile", "EMILE", "Zoë", "zoe", None, "ß", "Ångström", "a", "A", "a"]
    rows = []
    for i in range(3000):
        name = odd[i % len(odd)] if i % 7 == 0 else f"n{(i * 7919) % 1000:04d}"
        cat = ["Tank", "TÂNK", "tank "][i % 3] if i % 10 else ["Support", None][i % 20 // 10]
        rows.append((i, name, None, cat))
    e = spark.createDataFrame(rows, "id bigint, name string, tier string, category string").repartition(17)
    # Without coalescing, the 23 range partitions split the large group into many chunks.
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rows_of(gold.by_category(e))
        as_tier = e.withColumnRenamed("tier", "t").withColumnRenamed("category", "tier")
        tiers = rows_of(gold.by_tier(as_tier).select("tier", "entity_count", "members"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == _expected(rows)
    assert sorted(tiers) == sorted(_expected(rows))

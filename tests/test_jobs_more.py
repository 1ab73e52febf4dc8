"""Approximate jobs within their bounds; refresh and cascade delete against plain loops."""

import math

import pytest

from strata.plans import landing as landing_jobs
from strata.plans import silver, sketches
from strata.sources import landing
from strata.sources.tables import read_table

from . import brute
from .compare import rows_of


@pytest.fixture(params=["sf0.01", "odd", "sf0.1"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_distinct_within_five_percent(spark, root):
    exact = {}
    for sid, s in brute.snapshots(brute.load(root, "snapshot_docs")).items():
        for _, ok, lst, _ in s["pages"]:
            for e in lst:
                if isinstance(e, dict) and brute.is_int(e.get("id")):
                    exact.setdefault(s["source"], set()).add(e["id"])
    got = {r["source"]: r["approx_entities"] for r in sketches.approx_distinct_entities_per_source(spark, root).collect()}
    assert set(got) == set(exact)
    for src, ids in exact.items():
        assert abs(got[src] - len(ids)) <= 0.05 * len(ids), (src, got[src], len(ids))


def _within_rank(value, values, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_page_size_quantiles_within_rank_error(spark, root):
    sizes = {}
    for d in brute.distinct_pages(brute.load(root, "snapshot_docs")):
        sizes.setdefault(d["source"], []).append(len(d["payload"].encode()))
    for r in sketches.approx_page_size_quantiles(spark, root).collect():
        assert _within_rank(r["payload_bytes"], sizes[r["source"]], r["q"]), r


def test_children_quantiles_within_rank_error(spark, root):
    heroes = brute.load(root, "heroes")
    kids = {}
    for t in ("hero_powers", "hero_gadgets"):
        for c in brute.load(root, t):
            kids.setdefault((t, c["entity_id"]), set()).add(c["id"])
    totals = [len(kids.get(("hero_powers", h["id"]), ())) + len(kids.get(("hero_gadgets", h["id"]), ())) for h in heroes]
    got = sketches.approx_children_quantiles(spark, root).collect()
    assert sorted(r["q"] for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        assert _within_rank(r["value"], totals, r["q"]), r


def test_refresh_all_layers_summary(spark, root):
    base = brute.load(root, "snapshot_docs")
    new_rows = rows_of(landing.complete_round_pages(read_table(spark, root, "fetch_landing"), read_table(spark, root, "snapshot_docs")))
    extended = base + [
        {"snapshot_id": r[0], "part_no": r[1], "source": r[2], "extracted_at": r[3], "payload": r[4]} for r in new_rows
    ]
    sid = brute.latest_sid(extended)
    snap = brute.snapshots([d for d in extended if d["snapshot_id"] == sid])[sid]
    if not snap["loadable"]:
        with pytest.raises(silver.RejectedSnapshot):
            landing_jobs.refresh_all_layers(spark, root).collect()
        return
    e, c = brute.state_from_tables(root)
    brute.merge_snapshot(e, c, sid, snap)
    import unicodedata

    def fold(s):
        s = s.rstrip(" ")
        return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.category(ch).startswith("M")).lower()

    cats = {fold(r["category"]) for r in e.values() if r["category"] is not None}
    tiers = {fold(r["tier"]) for r in e.values() if r["tier"] is not None}
    expected = [(len(e), len(c["power"]), len(c["gadget"]), len(cats), len(tiers), max(d["extracted_at"] for d in extended))]
    assert rows_of(landing_jobs.refresh_all_layers(spark, root)) == expected


def test_cascade_delete_children(spark, root):
    from strata.operators import merge

    entities, children = silver._state(spark, root)
    ids = merge.retired_ids(read_table(spark, root, "hero_retirements"))
    kept, kids = merge.cascade_delete(entities, children, ids)
    gone = {r["entity_id"] for r in brute.load(root, "hero_retirements")}
    for kind, table in (("power", "hero_powers"), ("gadget", "hero_gadgets")):
        expected = sorted(r["id"] for r in brute.load(root, table) if r["entity_id"] not in gone)
        assert sorted(r["id"] for r in kids[kind].collect()) == expected
    again, kids2 = merge.cascade_delete(kept, kids, ids)
    assert again.count() == kept.count() and kids2["power"].count() == kids["power"].count()

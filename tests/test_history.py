"""History, flatten and merge jobs against the plain-Python loops in brute.py."""

import pytest
from pyspark.sql import functions as F

from strata.plans import bronze, silver
from strata.sources.tables import VersionedTables, read_table

from . import brute
from .compare import rows_of, sort_key

SCALES = ["sf0.01", "odd"]


def same(got, expected):
    got = sorted(got, key=sort_key)
    expected = sorted((tuple(r) for r in expected), key=sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)


@pytest.fixture(params=SCALES)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_replay_matches_sequential_loads(spark, root):
    docs = read_table(spark, root, "snapshot_docs")
    merged, kids, skipped = silver.replay(docs)
    e, c = brute.replay(brute.load(root, "snapshot_docs"))
    same(rows_of(merged.select(*brute.ENTITY)), brute.rows(e, brute.ENTITY))
    for kind in brute.KINDS:
        same(rows_of(kids[kind].select(*brute.CHILD)), brute.rows(c[kind], brute.CHILD))
    snaps = brute.snapshots(brute.load(root, "snapshot_docs"))
    same(rows_of(skipped.select("snapshot_id")), [(s,) for s, v in snaps.items() if not v["loadable"]])


def test_replay_job_returns_heroes(spark, root):
    e, _ = brute.replay(brute.load(root, "snapshot_docs"))
    same(rows_of(silver.silver_replay_history(spark, root).select(*brute.ENTITY)), brute.rows(e, brute.ENTITY))


def test_silver_load_matches_one_sequential_load(spark, root):
    e, c = brute.silver_load(root)
    same(rows_of(silver.silver_load(spark, root).select(*brute.ENTITY)), brute.rows(e, brute.ENTITY))
    same(rows_of(silver.silver_upsert_entities(spark, root).select(*brute.ENTITY)), brute.rows(e, brute.ENTITY))
    same(rows_of(silver.silver_insert_new_powers(spark, root).select(*brute.CHILD)), brute.rows(c["power"], brute.CHILD))
    same(rows_of(silver.silver_insert_new_gadgets(spark, root).select(*brute.CHILD)), brute.rows(c["gadget"], brute.CHILD))
    audit = [(r["id"], r["created_at"], r["updated_at"]) for r in e.values()]
    same(rows_of(silver.silver_audit_timestamps(spark, root)), audit)


def test_silver_load_is_idempotent(spark, root):
    once = silver.silver_load(spark, root)
    docs = read_table(spark, root, "snapshot_docs")
    pages = silver.snapshot_pages(docs, silver.latest_snapshot_id(docs))
    store = VersionedTables(spark, f"{spark.conf.get('spark.checkpoint.dir')}/idem/{abs(hash(root))}")
    children = {"power": silver.merge.insert_new_children(read_table(spark, root, "hero_powers"), silver.merge.child_candidates(silver.validated_elements(pages), "power")),
                "gadget": silver.merge.insert_new_children(read_table(spark, root, "hero_gadgets"), silver.merge.child_candidates(silver.validated_elements(pages), "gadget"))}
    v = silver.load_snapshot(pages, once, children, store)
    same(rows_of(store.read("heroes", v)), rows_of(once))
    same(rows_of(store.read("hero_powers", v)), rows_of(children["power"]))


def test_state_as_of_uses_only_the_past(spark, root):
    docs = brute.load(root, "snapshot_docs")
    times = sorted({d["extracted_at"] for d in docs})
    cut = times[len(times) // 2]
    e, _ = brute.replay(docs, keep=lambda sid, s: s["extracted_at"] <= cut)
    got = silver.state_as_of(read_table(spark, root, "snapshot_docs"), cut)
    same(rows_of(got.select(*brute.ENTITY)), brute.rows(e, brute.ENTITY))


def test_catch_up_resumes_without_merging_twice(spark, root, tmp_path):
    docs_rows = brute.load(root, "snapshot_docs")
    heroes = read_table(spark, root, "heroes")
    since = silver.state_mark(heroes)
    e, c = brute.state_from_tables(root)
    e, c = brute.replay(docs_rows, e, c, keep=lambda sid, s: s["extracted_at"] > since)
    docs = read_table(spark, root, "snapshot_docs")
    children = {"power": read_table(spark, root, "hero_powers"), "gadget": read_table(spark, root, "hero_gadgets")}
    times = sorted({d["extracted_at"] for d in docs_rows if d["extracted_at"] > since})
    store = VersionedTables(spark, str(tmp_path / "catch_up"))
    if len(times) > 1:
        stop = times[len(times) // 2]
        silver.catch_up(docs.where(F.col("extracted_at") <= F.lit(str(stop)).cast("timestamp_ntz")), heroes, children, since, store, batch_snapshots=2)
    v = silver.catch_up(docs, heroes, children, since, store, batch_snapshots=3)
    assert silver.catch_up(docs, heroes, children, since, store) == v
    same(rows_of(store.read("heroes", v).select(*brute.ENTITY)), brute.rows(e, brute.ENTITY))
    for kind, name in (("power", "hero_powers"), ("gadget", "hero_gadgets")):
        same(rows_of(store.read(name, v).select(*brute.CHILD)), brute.rows(c[kind], brute.CHILD))


def test_version_history(spark, root):
    same(rows_of(bronze.entity_version_history(spark, root)), brute.version_history(brute.load(root, "snapshot_docs")))


def test_snapshot_entity_changes(spark, root):
    same(rows_of(bronze.snapshot_entity_changes(spark, root)), brute.entity_changes(brute.load(root, "snapshot_docs")))


def test_child_moves_and_renames(spark, root):
    docs = brute.load(root, "snapshot_docs")
    same(rows_of(bronze.child_parent_moves(spark, root)), brute.child_parent_moves(docs))
    same(rows_of(bronze.child_renames(spark, root)), brute.child_renames(docs))


def test_first_last_seen(spark, root):
    same(rows_of(bronze.entity_first_last_seen(spark, root)), brute.first_last_seen(brute.load(root, "snapshot_docs")))


def test_child_id_reuse_components(spark, root):
    same(rows_of(bronze.child_id_reuse_components(spark, root)), brute.components(brute.load(root, "snapshot_docs")))


def test_document_health_and_stats(spark, root):
    docs = brute.load(root, "snapshot_docs")
    same(rows_of(bronze.bronze_document_health(spark, root)), brute.page_health(docs))
    same(rows_of(bronze.bronze_snapshot_stats(spark, root)), brute.snapshot_stats(docs))


def test_field_inventory(spark, root):
    same(rows_of(bronze.bronze_field_inventory(spark, root)), brute.field_inventory(brute.load(root, "snapshot_docs")))


def test_check_columns_on_flagged_snapshots(spark, root):
    docs = brute.load(root, "snapshot_docs")
    flagged = {d["snapshot_id"] for d in docs if brute.violations(docs, d["snapshot_id"])}
    for sid in sorted(flagged | {brute.latest_sid(docs)}):
        got = rows_of(silver.silver_check_columns(spark, root, sid))
        same(got, brute.violations(docs, sid))


def test_flatten_rows(spark, root):
    docs = brute.load(root, "snapshot_docs")
    snaps = brute.snapshots(docs)
    odd = {d["snapshot_id"] for d in docs if any(v[0] != "page" for v in brute.violations(docs, d["snapshot_id"]))}
    for sid in sorted(odd | set(sorted(s for s, v in snaps.items() if v["objects"])[-3:]) | {brute.latest_sid(docs)}):
        if not snaps[sid]["objects"]:
            with pytest.raises(ValueError):
                silver.silver_flatten_entities(spark, root, sid)
            continue
        same(rows_of(silver.silver_flatten_entities(spark, root, sid)), brute.flatten(docs, sid))
        same(rows_of(silver.silver_flatten_powers(spark, root, sid)), brute.flatten(docs, sid, "power"))
        same(rows_of(silver.silver_flatten_gadgets(spark, root, sid)), brute.flatten(docs, sid, "gadget"))


def test_top10_from_history_matches_replayed_tables(spark, root):
    from strata.plans import gold as gold_jobs

    e, c = brute.replay(brute.load(root, "snapshot_docs"))
    total = {
        i: len({k for k, v in c["power"].items() if v["entity_id"] == i}) + len({k for k, v in c["gadget"].items() if v["entity_id"] == i})
        for i in e
    }
    import unicodedata

    def fold(s):
        return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.category(ch).startswith("M")).lower()

    ranked = sorted(e.values(), key=lambda r: (-total[r["id"]], fold(r["name"]), r["name"], r["id"]))[:10]
    got = rows_of(gold_jobs.gold_top10_from_history(spark, root))
    assert got == [(i + 1, r["id"], r["name"], total[r["id"]]) for i, r in enumerate(ranked)]


def test_reconcile_state(spark, root):
    from strata.plans import gold as gold_jobs

    e, _ = brute.replay(brute.load(root, "snapshot_docs"))
    stored = {r["id"]: r for r in brute.load(root, "heroes")}
    cols = ["name", "tier", "category", "created_at", "updated_at"]
    expected = []
    for i in set(e) | set(stored):
        if i not in e:
            expected.append((i, "only_stored", ()))
        elif i not in stored:
            expected.append((i, "only_history", ()))
        else:
            d = tuple(c for c in cols if e[i][c] != stored[i][c])
            expected.append((i, "differs" if d else "match", d))
    same(rows_of(gold_jobs.silver_reconcile_state(spark, root)), expected)

"""Figures after every day and every round against a plain loop over the snapshots."""

import datetime
import json
import unicodedata
from decimal import ROUND_HALF_UP, Decimal


from strata.plans.catalog import JOBS
from strata.plans.crawls import pipeline_end_to_end
from strata.plans.landing import source_fetch_json
from strata.plans.silver import store_for
from strata.session import warehouse_root
from tests import brute


def fold(value: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", value.rstrip(" ")) if not unicodedata.category(c).startswith("M"))
    return plain.lower()


def figures(entities: dict, children: dict) -> tuple:
    dims = [len({fold(e[c]) for e in entities.values() if e[c] is not None}) for c in ("category", "tier")]
    return len(entities), len(children["power"]), len(children["gadget"]), *dims


def mean(n: int, of: int) -> float | None:
    return float((Decimal(n) / Decimal(of)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if of else None


def daily(docs: list[dict]) -> list[tuple]:
    entities, children, days = {}, {"power": {}, "gadget": {}}, {}
    for sid, s in brute.ordered(brute.snapshots(docs)):
        if s["loadable"]:
            brute.merge_snapshot(entities, children, sid, s)
            found = figures(entities, children)
            days[s["extracted_at"].date()] = (*found, mean(found[1], found[0]), mean(found[2], found[0]))
    return sorted((d, *x) for d, x in days.items())


def test_trend_equals_a_replay_per_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = JOBS["gold_kpi_trend"](spark, root).collect()
    assert sorted(map(tuple, rows)) == daily(brute.load(root, "snapshot_docs"))


def test_values_that_vanish_and_return(spark, tmp_path):
    # Made-up snapshots: a category is lost, comes back in another spelling, and a late snapshot counts in its own day.
    def page(*entities):
        return json.dumps({"list": [{"id": i, "name": "n", "class": {"name": c}, "starPowers": p} for i, c, p in entities]})

    pages = [
        (1, 1, page((1, "Tank", [{"id": 5}]), (2, "tänk ", []))),
        (2, 2, page((1, None, [{"id": 5}, {}]))),
        (3, 3, page((2, "Mage", []))),
        (5, 5, page((1, "TANK", [7]), (1, "Mage", None))),
        (6, 4, page((2, "Tank", []))),
        (7, 6, '{"list": []}'),
        (8, 7, '{"list": [{"id": "1", "name": "n"}]}'),
    ]
    rows = [(s, 0, "a", datetime.datetime(2024, 1, d), p, None) for s, d, p in pages]
    docs = spark.createDataFrame(rows * 2, "snapshot_id long, part_no int, source string, extracted_at timestamp_ntz, payload string, created_at timestamp_ntz")
    docs.write.parquet(f"{tmp_path}/snapshot_docs.parquet")
    found = sorted(map(tuple, JOBS["gold_kpi_trend"](spark, str(tmp_path)).collect()))
    assert found == daily([dict(zip(docs.columns, r)) for r in rows])
    assert [r[4] for r in found] == [1, 1, 1, 1, 2, 2] and len(found) == 6


def test_rounds_equal_one_load_after_another(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = sorted(map(tuple, pipeline_end_to_end(spark, root).collect()), key=lambda r: (r[1], r[0]))
    known = {d["snapshot_id"] for d in brute.load(root, "snapshot_docs")}
    newest = max(d["extracted_at"] for d in brute.load(root, "snapshot_docs"))
    attempts = {}
    for r in source_fetch_json(spark, root).collect():
        if r["round_id"] not in known:
            pages = attempts.setdefault(r["round_id"], {})
            good = r["http_status"] == 200 and isinstance(brute.parse(r["body"] or ""), dict)
            pages.setdefault(r["page_no"], []).extend([(r["requested_at"], r["fetch_id"], r)] if good else [])
    docs = []
    for sid, pages in attempts.items():
        if all(pages.values()):
            chosen = {p: max(x, key=lambda a: a[:2]) for p, x in pages.items()}
            at = max(a[0] for a in chosen.values())
            docs += [{"snapshot_id": sid, "part_no": p, "source": a[2]["source"], "extracted_at": at, "payload": a[2]["body"]} for p, a in chosen.items()]
    entities, children = brute.state_from_tables(root)
    expected = []
    for sid, s in brute.ordered(brute.snapshots(docs)):
        if s["loadable"]:
            brute.merge_snapshot(entities, children, sid, s)
        newest = max(newest, s["extracted_at"])
        expected.append((sid, s["extracted_at"], s["loadable"], *figures(entities, children), newest))
    assert rows == expected and {r[2] for r in rows} >= {True}
    store = store_for(spark, "pipeline_end_to_end", root)
    assert sorted(map(tuple, store.read("heroes").collect())) == sorted(brute.rows(entities, brute.ENTITY))
    # A second run fetches, appends and changes nothing.
    count = lambda: [spark.read.parquet(f"{warehouse_root(spark)}/{x}").count() for x in ("landing/*/*", "bronze/*/appended/*")]
    before, version = count(), store.latest()
    again = pipeline_end_to_end(spark, root)
    assert sorted(map(tuple, again.collect()), key=lambda r: (r[1], r[0])) == expected
    assert count() == before and store.latest() == version
    assert spark.table("gold_summary").first()["total_entities"] == len(entities)

"""Random small feeds: the closed-form replay equals loading snapshots one by one."""

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import silver

from . import brute
from .compare import rows_of
from .test_history import same

# Made-up values for generated test feeds, odd ones included.
NAMES = st.one_of(st.none(), st.sampled_from(["Ada", "ada", "Åda", "Bo ", "x" * 101, ""]))
SUB = st.one_of(st.none(), st.just("missing"), st.fixed_dictionaries({"name": st.sampled_from(["Rare", "rare", "Epic"])}))
IDS = st.one_of(st.integers(1, 4), st.just("3"), st.none())


def child():
    return st.fixed_dictionaries({"id": st.one_of(st.integers(10, 13), st.none()), "name": NAMES})


def element():
    def build(i, n, r, c, sp, g):
        e = {"name": n}
        if i is not None:
            e["id"] = i
        if r != "missing":
            e["rarity"] = r
        if c != "missing":
            e["class"] = c
        if sp is not None:
            e["starPowers"] = sp
        if g is not None:
            e["gadgets"] = g
        return e

    kids = st.one_of(st.none(), st.lists(child(), max_size=3))
    return st.builds(build, IDS, NAMES, SUB, SUB, kids, kids)


PAGE = st.one_of(
    st.builds(lambda els: json.dumps({"list": els}), st.lists(element(), max_size=4)),
    st.sampled_from(['{"list": [', "[1]", "{}", '{"list": null}']),
)
FEED = st.lists(
    st.tuples(st.integers(0, 3), st.lists(PAGE, min_size=1, max_size=2)), min_size=1, max_size=4
)


@settings(max_examples=8, deadline=None, database=None, suppress_health_check=list(HealthCheck))
@given(FEED)
def test_replay_equals_sequential_loads(spark, feed):
    rows = []
    for sid, (day, pages) in enumerate(feed, start=1):
        t = datetime.datetime(2024, 1, 1) + datetime.timedelta(days=day)
        for part, payload in enumerate(pages):
            rows.append({"snapshot_id": sid, "part_no": part, "source": "s", "extracted_at": t, "payload": payload})
            if part == 0 and sid % 2:
                rows.append(dict(rows[-1]))
    df = spark.createDataFrame(
        [(r["snapshot_id"], r["part_no"], r["source"], r["extracted_at"], r["payload"], None) for r in rows],
        "snapshot_id bigint, part_no int, source string, extracted_at timestamp_ntz, payload string, created_at timestamp_ntz",
    )
    merged, kids, _ = silver.replay(df)
    e, c = brute.replay(rows)
    same(rows_of(merged.select(*brute.ENTITY)), brute.rows(e, brute.ENTITY))
    for kind in brute.KINDS:
        same(rows_of(kids[kind].select(*brute.CHILD)), brute.rows(c[kind], brute.CHILD))

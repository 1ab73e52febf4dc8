"""Streams fed shuffled, split and repeated input, stopped and restarted, equal the batch results."""

import datetime
import shutil

import pytest
from pyspark.sql import functions as F

from strata.sources import landing
from strata.sources.tables import read_table, table_path
from strata.spec import LANDING_DDL, SNAPSHOT_DDL
from strata.streaming import snapshots
from strata.streaming.landing import StreamingIngest
from strata.plans.landing import SnapshotHistory

from . import brute
from .compare import rows_of
from .test_history import same


def split_files(spark, root, table, out, parts=5, seed=7):
    """Write the table as ``parts`` shuffled files plus one repeated file; returns the files."""
    df = read_table(spark, root, table)
    df.orderBy(F.rand(seed)).repartition(parts).write.parquet(str(out))
    files = sorted(p for p in out.iterdir() if p.suffix == ".parquet")
    dup = out / ("z-repeat" + files[0].name)
    shutil.copy(files[0], dup)
    return files + [dup]


def feed(files, src, upto):
    src.mkdir(exist_ok=True)
    for f in files[:upto]:
        if not (src / f.name).exists():
            shutil.copy(f, src / f.name)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_streaming_silver_equals_replay(spark, root, tmp_path):
    files = split_files(spark, root, "snapshot_docs", tmp_path / "parts")
    src = tmp_path / "src"
    proc = snapshots.StreamingSilver(spark, str(tmp_path / "state"))
    for upto in (3, len(files)):
        feed(files, src, upto)
        snapshots.run_snapshot_stream(spark, str(src), proc, str(tmp_path / "ck"), max_files_per_trigger=1)
    e, c = brute.replay(brute.load(root, "snapshot_docs"))
    same(rows_of(proc.heroes().select(*brute.ENTITY)), brute.rows(e, brute.ENTITY))
    for kind, name in (("power", "hero_powers"), ("gadget", "hero_gadgets")):
        same(rows_of(proc.store.read(name).select(*brute.CHILD)), brute.rows(c[kind], brute.CHILD))


def test_streaming_changes_equal_batch_diff(spark, root, tmp_path):
    files = split_files(spark, root, "snapshot_docs", tmp_path / "parts", seed=11)
    src = tmp_path / "src"
    proc = snapshots.StreamingChanges(spark, str(tmp_path / "state"))
    for upto in (2, len(files)):
        feed(files, src, upto)
        snapshots.run_snapshot_stream(spark, str(src), proc, str(tmp_path / "ck"), max_files_per_trigger=1)
    same(rows_of(proc.changes()), brute.entity_changes(brute.load(root, "snapshot_docs")))


def test_snapshots_per_day_counts_late_rows(spark, root, tmp_path):
    files = split_files(spark, root, "snapshot_docs", tmp_path / "parts", seed=3)
    src = tmp_path / "src"
    feed(files, src, 2)
    snapshots.snapshots_per_day(spark, str(src), str(tmp_path / "state"))
    feed(files, src, len(files))
    got = snapshots.snapshots_per_day(spark, str(src), str(tmp_path / "state"))
    acc = {}
    for d in brute.distinct_pages(brute.load(root, "snapshot_docs")):
        k = (d["source"], d["extracted_at"].date())
        a = acc.setdefault(k, [0, set(), 0])
        a[0] += 1
        a[1].add(d["snapshot_id"])
        a[2] += len(d["payload"].encode())
    same(rows_of(got), [(s, day, a[0], len(a[1]), a[2]) for (s, day), a in acc.items()])


def test_streaming_ingest_equals_batch_ingest(spark, root, tmp_path):
    files = split_files(spark, root, "fetch_landing", tmp_path / "parts", parts=4)
    src = tmp_path / "src"
    base = read_table(spark, root, "snapshot_docs")
    history = SnapshotHistory(spark, table_path(root, "snapshot_docs"), str(tmp_path / "history"))
    proc = StreamingIngest(spark, str(tmp_path / "state"), base, history)
    feed(files, src, 2)
    proc.run(str(src), max_files_per_trigger=1)
    feed(files, src, len(files))
    proc.run(str(src), max_files_per_trigger=1)
    proc.run(str(src), max_files_per_trigger=1, finished=True)
    expected = landing.complete_round_pages(read_table(spark, root, "fetch_landing"), base)
    got = history.appended().select(*expected.columns)
    same(rows_of(got), rows_of(expected))
    assert got.count() == got.select("snapshot_id", "part_no").distinct().count()


def test_drained_run_leaves_open_rounds_alone(spark, tmp_path):
    # Made-up attempts: page 0 of rounds 7 and 8 first, then page 1, usable for round 7 only.
    def land(name, *rows):
        full = [(f, r, "s", "u", p, 1, datetime.datetime(2024, 7, 1, 0, f), status, "application/json", body) for f, r, p, status, body in rows]
        spark.createDataFrame(full, LANDING_DDL).coalesce(1).write.parquet(str(tmp_path / name))
        for file in (tmp_path / name).glob("*.parquet"):
            (tmp_path / "src").mkdir(exist_ok=True)
            shutil.copy(file, tmp_path / "src" / f"{name}.parquet")

    base = spark.createDataFrame([], SNAPSHOT_DDL)
    base.write.parquet(str(tmp_path / "docs"))
    history = SnapshotHistory(spark, str(tmp_path / "docs"), str(tmp_path / "history"))
    land("first", (1, 7, 0, 200, "{}"), (2, 8, 0, 200, "{}"))
    StreamingIngest(spark, str(tmp_path / "state"), base, history).run(str(tmp_path / "src"))
    assert history.appended() is None
    land("second", (3, 7, 1, 200, "{}"), (4, 8, 1, 500, None))
    StreamingIngest(spark, str(tmp_path / "state"), base, history).run(str(tmp_path / "src"), finished=True)
    got = sorted((r["snapshot_id"], r["part_no"], r["extracted_at"].minute) for r in history.appended().collect())
    assert got == [(7, 0, 3), (7, 1, 3)]
    left = spark.read.parquet(str(tmp_path / "state" / "quarantine")).collect()
    assert [(r["round_id"], r["page_no"], r["reason"]) for r in left] == [(8, 1, "http 500")]


def test_later_page_of_a_known_round_is_appended(spark, tmp_path):
    spark.createDataFrame([], SNAPSHOT_DDL).write.parquet(str(tmp_path / "docs"))
    history = SnapshotHistory(spark, str(tmp_path / "docs"), str(tmp_path / "history"))
    columns = "snapshot_id long, part_no int, source string, extracted_at timestamp_ntz, payload string"
    for pages in (1, 2, 2):
        history.append(spark.createDataFrame([(7, k, "s", None, "{}") for k in range(pages)], columns))
    assert sorted(r["part_no"] for r in history.appended().collect()) == [0, 1]

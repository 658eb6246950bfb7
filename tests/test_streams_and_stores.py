"""Relabel store, streaming jobs and the incremental export load, across reruns."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from wafertrace.operators import relabel as R
from wafertrace.sources import exports as X
from wafertrace.sources.monthly import unused_folders
from wafertrace.sources.run_store import RELABEL_SCHEMA, RunStore
from wafertrace.sources.versions import read_table, replace_table
from wafertrace.streaming import runs_stream as RS
from wafertrace.streaming.exports_stream import LINES_SCHEMA, ExportStore, load_arrived_exports

T0 = dt.datetime(2025, 1, 5, 8)
RUNS_SCHEMA = "run_id long, run_time timestamp_ntz, s0 double, s1 double, pass_fail int"


def _relabels(spark, rows):
    return spark.createDataFrame(rows, RELABEL_SCHEMA)


def test_relabels_latest_wins_failing_first_and_repeat_safe(spark, scratch_dir):
    runs = spark.createDataFrame(
        [(1, T0, 1.0, 2.0, -1), (2, T0, 1.0, 2.0, 1), (3, T0, 1.0, 2.0, None), (3, T0, 1.0, 2.0, None)], RUNS_SCHEMA
    )
    later = T0 + dt.timedelta(days=2)
    # Made-up corrections: sources and notes are invented for the test.
    batch1 = _relabels(spark, [
        (1, 1, later, "qa", None),
        (1, 1, later, "qa", None),  # repeated row counts once
        (2, -1, later, "QA ", "ok"),
        (2, 1, later, "line", "same instant, failing verdict wins"),
        (9, 1, later, "qa", None),  # unknown run: kept aside
        (3, None, later, "qa", "no verdict"),
    ])
    batch2 = _relabels(spark, [(1, -1, T0 + dt.timedelta(days=1), "qa", "older, arrives late")])
    store = RunStore(spark, os.path.join(scratch_dir, "store"))
    store.append_relabels(batch1, "1")
    store.append_relabels(batch2, "2")
    store.update(runs)
    first = {r["run_id"]: r for r in store.current().collect()}
    assert first[1]["pass_fail"] == 1 and first[1]["relabel_count"] == 2
    assert first[2]["pass_fail"] == 1 and first[2]["relabel_count"] == 2
    assert first[3]["pass_fail"] is None and first[3]["relabel_count"] == 0 and first[3]["relabeled_at"] is None
    assert set(first) == {1, 2, 3}
    assert first[1]["s1"] == 2.0
    assert [r["run_id"] for r in store.orphans().collect()] == [9]
    store.append_relabels(batch1, "1")  # a replayed batch
    store.append_relabels(batch1, "3")  # the same relabels applied again
    store.update(runs)
    again = {r["run_id"]: tuple(r) for r in store.current().collect()}
    assert again == {k: tuple(v) for k, v in first.items()}
    # A run that appears later gets its waiting relabel, and is no orphan any more.
    grown = store.update(runs.unionByName(spark.createDataFrame([(9, T0, 1.0, 2.0, -1)], RUNS_SCHEMA)))
    assert {r["run_id"]: r["pass_fail"] for r in grown.collect()}[9] == 1
    assert store.orphans().count() == 0
    conflicts = R.relabel_conflicts(batch1.unionByName(batch2), runs).collect()
    assert [(r["run_id"], r["fail_votes"], r["pass_votes"], r["known"]) for r in conflicts] == [(2, 1, 1, True)]


ARROW_RUNS = pa.schema(
    [("run_id", pa.int64()), ("run_time", pa.timestamp("us")), ("s0", pa.float64()), ("s1", pa.float64()), ("pass_fail", pa.int32())]
)
ARROW_LINES = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])


def _arrive(folder, name, rows, schema):
    """One arriving file: a single Parquet file dropped into the landing folder."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _write_runs(spark, folder, name, rows):
    _arrive(folder, name, rows, ARROW_RUNS)


def _stream_monthly(spark, folder, out, ckpt):
    schema = spark.createDataFrame([], RUNS_SCHEMA).schema
    src = RS.file_stream(spark, folder, schema, "*.parquet", files_per_batch=1)
    RS.run_until_caught_up(RS.monthly_counts(src), RS.replace_with(out), ckpt, "complete")
    return RS.monthly_rate(read_table(spark, out))


def test_stream_gaps_are_split_by_late_runs(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "gaps")
    _write_runs(spark, folder, "b1", [(1, T0, 1.0, 1.0, -1), (2, T0 + dt.timedelta(hours=20), 1.0, 1.0, -1)])
    schema = spark.createDataFrame([], RUNS_SCHEMA).schema
    out, ckpt = os.path.join(scratch_dir, "slots"), os.path.join(scratch_dir, "ckpt")

    def gaps():
        src = RS.file_stream(spark, folder, schema, "*.parquet", files_per_batch=1)
        RS.run_until_caught_up(RS.slot_bounds(src), RS.replace_with(out), ckpt, "complete")
        return [r["gap_us"] // 3_600_000_000 for r in RS.gaps_from_slots(read_table(spark, out)).collect()]

    assert gaps() == [20]
    _write_runs(spark, folder, "b2", [(3, T0 + dt.timedelta(hours=10), 1.0, 1.0, -1)])
    assert gaps() == [10, 10]


def _lines_file(spark, folder, name, rows):
    _arrive(folder, name, rows, ARROW_LINES)


def test_incremental_export_load_loads_each_file_once(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "landing")
    a = [("a.csv", 1, "Time,0,Pass/Fail"), ("a.csv", 2, "2025-01-01 00:00:00,1.5,-1"), ("a.csv", 3, "bad,1")]
    b = [("b.csv", 1, "Time,7,0,Pass/Fail"), ("b.csv", 2, "2025-01-02 00:00:00,7.5,2.5,1"), ("b.csv", 3, "")]
    root = os.path.join(scratch_dir, "store")

    def load(checkpoint="ckpt"):
        stream = RS.table_stream(spark, folder, spark.createDataFrame([], LINES_SCHEMA).schema)
        rows = load_arrived_exports(stream, root, os.path.join(scratch_dir, checkpoint)).collect()
        return sorted(tuple(r) for r in rows)

    _lines_file(spark, folder, "f1", a)
    with monkeypatch.context() as stopped:
        # Made-up failure: the load stops after the runs are stored and before the ledger is.
        stopped.setattr(X, "line_counts", lambda lines: 1 / 0)
        with pytest.raises(Exception):
            load()
    assert ExportStore(spark, root).exported_runs() is None
    assert load("other checkpoint") == [("a.csv", 1, 1)]
    _lines_file(spark, folder, "f2", b)
    assert load() == load("third checkpoint") == load() == [("a.csv", 1, 1), ("b.csv", 1, 0)]
    columns = ("file_name", "line_no", "s0", "s7", "pass_fail")
    loaded = ExportStore(spark, root).exported_runs().select(*columns).collect()
    assert sorted(map(tuple, loaded)) == [("a.csv", 2, 1.5, None, -1), ("b.csv", 2, 2.5, 7.5, 1)]
    assert sorted(map(tuple, X.ingest(spark.read.parquet(folder)).select(*columns).collect())) == sorted(map(tuple, loaded))


def test_stored_tables_switch_only_when_complete(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    assert read_table(spark, root) is None
    held = replace_table(spark.range(3), root)
    os.makedirs(os.path.join(root, "v00000002-stopped"))  # made up: a write that stopped before its commit
    assert read_table(spark, root).count() == 3
    assert replace_table(spark.range(5), root).count() == 5
    assert read_table(spark, root).count() == 5 and held.count() == 3


def test_large_export_files_are_numbered_across_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "big.csv")
    lines = ["Time,0,Pass/Fail"] + [f"2025-01-01 00:00:{i % 60:02d},{i},-1\r" for i in range(1, 500)]
    with open(path, "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 3
        found = X.lines_from_files(spark, path).orderBy("line_no").collect()
        assert [(r["line_no"], r["line"]) for r in found] == list(enumerate(lines, 1))
        runs, bad = X.read_runs_csv(spark, path)
        assert sorted((r["line_no"], r["s0"]) for r in runs.collect()) == [(i + 1, float(i)) for i in range(1, 500)]
        assert bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_relabel_rewrites_only_its_month(spark, scratch_dir):
    rows = [(i, dt.datetime(2025, 1 + i % 3, 5), 1.0, None, -1) for i in range(30)]
    runs = spark.createDataFrame([*rows, rows[3]], RUNS_SCHEMA)
    store = RunStore(spark, os.path.join(scratch_dir, "store"))
    held = store.update(runs)
    before = set(held.inputFiles())
    assert store.update(runs).count() == 30 and set(store.current().inputFiles()) == before  # nothing changed
    relabel = spark.createDataFrame([(4, 1, dt.datetime(2025, 6, 1), "lab", None)], RELABEL_SCHEMA)
    store.append_relabels(relabel, "1")
    now = store.update(runs)
    assert {r.run_id: r.pass_fail for r in now.collect()} == {i: 1 if i == 4 else -1 for i in range(30)}
    gone, new = before - set(now.inputFiles()), set(now.inputFiles()) - before
    assert gone and new and all("stored_month=2025-02" in f for f in gone | new)
    assert {r.pass_fail for r in held.collect()} == {-1}  # a held result still reads its own files
    unused = unused_folders(spark, store.runs_path)
    assert len(unused) == 1 and unused[0].endswith("stored_month=2025-02")
    store.update(runs.where("run_id % 3 <> 0"))
    assert store.current().count() == 20
    assert store.update(runs.limit(0)).count() == 0

"""Load rules on small made-up inputs."""

from __future__ import annotations

import contextlib
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recordsync import workspace
from recordsync.functions.text import is_blank
from recordsync.operators import load as L
from recordsync.operators.sequence import with_row_seq
from recordsync.plans import extracts, loads

TARGET = "id string, name string, balance double, segment string"


def _spec(op, **kw):
    return L.LoadSpec(operation=op, batch_size=kw.pop("batch_size", 2), load_id="t",
                      checks=[(~is_blank(F.col("name")), "Name is required")], as_of=dt.datetime(2027, 1, 1), **kw)


def _target(spark):
    # made-up accounts for the test
    return spark.createDataFrame([("a", "A", 1.0, "x"), ("b", "B", 2.0, "y")], TARGET)


def _records(spark, rows):
    df = spark.createDataFrame(rows, "o int, id string, name string, balance double")
    return L.sequence_input(df, ["o"], drop=["o"])


def test_rejects_bad_arguments(spark):
    recs = _records(spark, [(0, "a", "A", 1.0)])
    with pytest.raises(ValueError):
        L.build_ledger(_target(spark), recs, _spec("delete"))
    for size in (0, -1):
        with pytest.raises(ValueError):
            L.build_ledger(_target(spark), recs, _spec("insert", batch_size=size))
    extra = recs.withColumn("unknown", F.lit(1))
    with pytest.raises(ValueError):
        L.build_ledger(_target(spark), extra, _spec("insert"))


def test_insert_rules(spark, scratch):
    rows = [(0, "a", "dup", 1.0), (1, None, "new", 2.0), (2, "c", " ", 3.0), (3, "c", "C1", 4.0), (4, "c", "C2", 5.0)]
    res = L.load(_target(spark), _records(spark, rows), _spec("insert"), os.path.join(scratch, "ins"))
    got = {r.row_seq: (r.success, r.error_message, r.batch_id) for r in res.ledger.collect()}
    assert got == {0: (False, "Duplicate Id", 0), 1: (True, None, 0), 2: (False, "Name is required", 1),
                   3: (True, None, 1), 4: (False, "Duplicate Id", 2)}
    ids = [r.id for r in res.target.collect()]
    assert len(ids) == len(set(ids)) == 4


def test_update_last_valid_wins_and_null_overwrites(spark, scratch):
    rows = [(0, "a", "A1", None), (1, "a", "A2", None), (2, "a", "", 9.0), (3, None, "N", 1.0), (4, "zz", "Z", 1.0)]
    res = L.load(_target(spark), _records(spark, rows), _spec("update"), os.path.join(scratch, "upd"))
    got = {r.row_seq: (r.success, r.error_message) for r in res.ledger.collect()}
    assert got == {0: (True, None), 1: (True, None), 2: (False, "Name is required"),
                   3: (False, "Id is required"), 4: (False, "Id not found")}
    target = {r.id: tuple(r) for r in res.target.collect()}
    assert target["a"] == ("a", "A2", None, "x")
    assert target["b"] == ("b", "B", 2.0, "y")


def test_upsert_adds_unknown_and_null_ids(spark, scratch):
    rows = [(0, "q", "Q1", 1.0), (1, "q", "Q2", 2.0), (2, None, "N", 3.0)]
    res = L.load(_target(spark), _records(spark, rows), _spec("upsert"), os.path.join(scratch, "ups"))
    target = {r.id: tuple(r) for r in res.target.collect()}
    assert target["q"] == ("q", "Q2", 2.0, None)
    assert len(target) == 4


def test_empty_input_gives_zero_summary(spark, scratch):
    empty = spark.createDataFrame([], "row_seq bigint, id string, name string")
    res = L.load(_target(spark), empty, _spec("insert"), os.path.join(scratch, "empty"))
    assert tuple(res.summary().first()) == (0, 0, 0)


def test_row_seq_is_a_dense_order(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("o"), F.col("id").alias("x"))
    seq = with_row_seq(df, ["o"], partitions=2000).collect()
    assert sorted(r.row_seq for r in seq) == list(range(1000))
    assert all(r.row_seq == r.o for r in seq)


@contextlib.contextmanager
def stopped_after(commits):
    """Make a job fail at the commit marker that follows ``commits`` others."""
    write = workspace.write_text

    def failing(spark, path, text):
        nonlocal commits
        if "/_committed/" in path or "/_done/" in path:
            if not commits:
                raise OSError("stopped")
            commits -= 1
        write(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(workspace, "write_text", failing)
        yield


def test_restart_resumes_without_repeats(spark, small):
    run = "restart-case"
    with stopped_after(0):
        loads.load_restart(spark, small, run_id=run, batch_size=200)
    with stopped_after(2):
        loads.load_restart(spark, small, run_id=run, batch_size=200)
    done = loads.load_restart(spark, small, run_id=run, batch_size=200)
    full = loads.load_accounts_upsert_ledger(spark, small)
    key = lambda r: r.row_seq
    got = sorted(done.collect(), key=key)
    want = sorted(full.collect(), key=key)
    assert [(r.row_seq, r.success, r.record_id, r.error_message) for r in got] == \
           [(r.row_seq, r.success, r.record_id, r.error_message) for r in want]
    assert {r.batch_id for r in got} == set(range(5))
    again = loads.load_restart(spark, small, run_id=run, batch_size=200)
    assert again.count() == done.count()


def test_extract_restart_keeps_written_ranges(spark, small):
    run = "extract-restart-case"
    with stopped_after(3):
        extracts.extract_restart(spark, small, run_id=run)
    done = extracts.extract_restart(spark, small, run_id=run)
    want = extracts.extract_accounts_partitioned(spark, small)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, want.collect()))


def test_incremental_two_runs_equal_one(spark, small):
    first = extracts.incremental_extract(spark, small, run_id="inc-case")
    second = extracts.incremental_extract(spark, small, run_id="inc-case")
    assert first.count() > 0 and second.count() == 0


def test_restart_with_another_commit_size(spark, scratch):
    records = spark.range(40).select(F.col("id").alias("row_seq"), F.lit("n").alias("name"))
    spec = _spec("insert")
    spec.batch_size = 4
    out = os.path.join(scratch, "sizes")
    with stopped_after(2):
        L.restartable_load(_target(spark), records, spec, out, batches_per_commit=1)
    with stopped_after(1):
        L.restartable_load(_target(spark), records, spec, out, batches_per_commit=3)
    ledger = L.restartable_load(_target(spark), records, spec, out, batches_per_commit=4).ledger
    assert sorted(r.row_seq for r in ledger.collect()) == list(range(40))


def test_row_seq_on_text_order(spark):
    # made-up keys; text ordering takes the sampled-edge path
    df = spark.createDataFrame([(f"k{i:04d}", i) for i in range(500)], "o string, x int")
    seq = with_row_seq(df, ["o"], partitions=5).collect()
    assert all(r.row_seq == r.x for r in seq)


def test_row_seq_with_a_huge_group_of_copies(spark):
    # made-up feed: one delivery repeated many times among ordinary rows
    hot = spark.range(0, 2500).select(F.lit(7).cast("bigint").alias("o"), F.lit("same").alias("v"))
    cold = spark.range(0, 300).select((F.col("id") * 3).alias("o"), F.col("id").cast("string").alias("v"))
    seq = with_row_seq(hot.unionByName(cold), ["o"], partitions=40)
    rows = seq.collect()
    assert sorted(r.row_seq for r in rows) == list(range(2800))
    hot_seqs = sorted(r.row_seq for r in rows if r.o == 7 and r.v == "same")
    assert hot_seqs == list(range(hot_seqs[0], hot_seqs[0] + 2500))
    assert hot_seqs[0] == len([r for r in rows if r.o < 7])


def test_retry_defaults_to_the_original_verb(spark, scratch):
    rows = [(0, "a", "", 1.0), (1, "q", "Q", 2.0)]
    first = L.load(_target(spark), _records(spark, rows), _spec("update"), os.path.join(scratch, "first"))
    again = L.retry(first, None, os.path.join(scratch, "again"),
                    repair=lambda df: df.withColumn("name", F.lit("fixed")))
    got = [(r.row_seq, r.original_row_seq, r.operation, r.attempt, r.success, r.error_message) for r in again.ledger.collect()]
    assert sorted(got) == [(0, 0, "update", 2, True, None), (1, 1, "update", 2, False, "Id not found")]


def test_insert_without_key_column_creates_every_valid_record(spark, scratch):
    recs = L.sequence_input(spark.createDataFrame([(0, "X"), (1, " ")], "o int, name string"), ["o"], drop=["o"])
    res = L.load(_target(spark), recs, _spec("insert"), os.path.join(scratch, "nokey"))
    got = sorted((r.row_seq, r.success, r.record_id is not None) for r in res.ledger.collect())
    assert got == [(0, True, True), (1, False, False)]
    assert res.target.count() == 3


def test_extract_restart_with_several_ranges_per_job(spark, small):
    from recordsync.operators import extract as X
    from recordsync.sources.tables import read_table

    job = X.RestartableExtract(workspace.run_dir(spark, "extract-restart-groups"))
    accounts = read_table(spark, small, "accounts")
    with stopped_after(4):
        job.run(accounts, "created_date", 10, extracts.ACCOUNT_FIELDS, extracts.HOT_ACCOUNTS, ranges_per_job=3)
    done = job.run(accounts, "created_date", 10, extracts.ACCOUNT_FIELDS, extracts.HOT_ACCOUNTS, ranges_per_job=3)
    want = extracts.extract_accounts_partitioned(spark, small)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, want.select(*done.columns).collect()))


def test_generated_id_collision_is_refused(spark, scratch):
    spec = _spec("insert")
    clash = L.new_id_stem(spec) + "0" * L.new_id_width(spec)
    target = spark.createDataFrame([(clash, "X", 1.0, "x")], TARGET)
    recs = _records(spark, [(0, None, "new", 1.0)])
    with pytest.raises(RuntimeError):
        L.load(target, recs, spec, os.path.join(scratch, "clash"))


def test_insert_restart_reproduces_created_ids(spark, small):
    run = "insert-restart-case"
    with stopped_after(1):
        loads.load_insert_restart(spark, small, run_id=run, batch_size=100)
    done = loads.load_insert_restart(spark, small, run_id=run, batch_size=100)
    full = loads.load_accounts_insert_ledger(spark, small)
    got = sorted((r.row_seq, r.success, r.record_id) for r in done.collect())
    want = sorted((r.row_seq, r.success, r.record_id) for r in full.collect())
    assert got == want

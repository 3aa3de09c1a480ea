"""Batch files hold every record once and unchanged, and united slices keep all rows and fields."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from recordsync.operators.extract import union_slices
from recordsync.operators.files import deliver_files, delivered_records
from recordsync.plans import extracts
from tests.oracle import assert_same, duck


def test_job_matches_sql(spark, small):
    assert_same(extracts.deliver_upload_files(spark, small), duck(small), extracts.DELIVER_UPLOAD_FILES_SQL)


def test_files_batches_and_repeated_runs(spark, scratch):
    """Made-up records whose text would break lines or quotes."""
    at = dt.datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    rows = [(f"{i:03}", [' "a"\n b ', "é\r\n", "", None][i % 4], at) for i in range(25)]
    people = spark.createDataFrame(rows, "id string, name string, at timestamp").repartition(6)
    objects = {"Person": people, "None": people.where("false")}
    manifest = deliver_files(objects, f"{scratch}/out", batch_size=10)
    assert sorted((r[0], r[1], r[3]) for r in manifest.collect()) == [("Person", 0, 10), ("Person", 1, 10), ("Person", 2, 5)]
    got = sorted((r[1], r[2], json.loads(r[3])) for r in delivered_records(spark, manifest).collect())
    assert [(b, s) for b, s, _ in got] == [(i // 10, i % 10) for i in range(25)]
    assert [(r["id"], r["name"]) for _, _, r in got] == [r[:2] for r in rows] and "05.678901" in got[0][2]["at"]
    again = deliver_files({"Person": people.limit(3)}, f"{scratch}/out", batch_size=10)
    assert sorted(again.collect()) == sorted(manifest.collect())
    with pytest.raises(ValueError):
        deliver_files({}, f"{scratch}/other")


def test_slices_that_cannot_be_united(spark):
    one = spark.createDataFrame([(1, "a")], "id int, x string")
    assert union_slices([one, one.select(one["id"].cast("long"))]).count() == 2
    with pytest.raises(ValueError, match="disagree on x"):
        union_slices([one, spark.createDataFrame([(1, 2)], "id int, x int")])

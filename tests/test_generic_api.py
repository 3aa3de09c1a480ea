"""Generic extract and load entry points on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync.operators import extract as X
from recordsync.operators import load as L


def test_union_slices_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(1,)], "id int")
    assert X.union_slices([a, b, a]).count() == 3


def test_load_data_from_list(spark, scratch):
    target = spark.createDataFrame([("a", "A", 1.0)], "id string, name string, balance double")
    # made-up records for the test
    rows = [{"id": "a", "name": "A2"}, {"id": "b", "name": None}, {"id": None, "name": "N"}]
    spec = L.LoadSpec(operation="upsert", load_id="list", as_of=dt.datetime(2027, 1, 1),
                      checks=[(F.col("name").isNotNull(), "Name is required")])
    res = L.load_data(target, rows, spec, os.path.join(scratch, "list"))
    summary = res.summary().first()
    assert (summary.total_records, summary.successful_records, summary.failed_records) == (3, 2, 1)
    names = {r.id: r.name for r in res.target.collect()}
    assert names["a"] == "A2" and len(names) == 2


def test_export_rerun_replaces_what_readers_see(spark, scratch):
    path = os.path.join(scratch, "export")
    first = spark.createDataFrame([(1, 0), (2, 1)], "id int, range_id int")
    second = spark.createDataFrame([(3, 1)], "id int, range_id int")
    assert sorted(r.id for r in X.export_parquet(first, path).collect()) == [1, 2]
    assert sorted(r.id for r in X.export_parquet(second, path).collect()) == [3]
    assert [r.id for r in X.read_export(spark, path, second.schema).collect()] == [3]

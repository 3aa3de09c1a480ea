"""Delivery to and extract from a service, here plain functions made up for the test."""

from __future__ import annotations

import os

import pytest

from recordsync.operators import deliver as DV
from recordsync.operators import ranges as R
from recordsync.sources.remote import remote_extract


def _send(operation, batch):
    if batch[0]["name"] == "n10":
        raise RuntimeError("service down")
    if batch[0]["name"] == "n20":
        return [{"success": True, "id": "x", "errors": []}]
    return [{"success": True, "id": r["name"], "errors": []} for r in batch]


def test_failed_batches_are_sent_again(spark, scratch):
    records = spark.createDataFrame([(i, f"n{i}") for i in range(25)], "row_seq bigint, name string")
    first = DV.deliver(records, _send, "insert", os.path.join(scratch, "first"), batch_size=10)
    assert sorted(r.row_seq for r in first.collect() if not r.success) == list(range(10, 25))
    assert {r.error_message for r in first.where("batch_id = 2").collect()} == {DV.COUNT_MISMATCH}
    again = DV.redeliver(first, lambda _, batch: [{"success": True, "id": r["name"]} for r in batch], "insert", os.path.join(scratch, "again"))
    got = sorted((r.row_seq, r.attempt, r.success, r.record_id) for r in again.collect())
    assert got == [(i, 2, True, f"n{i + 10}") for i in range(15)]


def test_repeated_keys_are_refused_before_sending(spark):
    records = spark.createDataFrame([(0, "a"), (1, "a"), (2, None), (3, None)], "row_seq bigint, id string")
    with pytest.raises(ValueError):
        DV.send_batches(records, _send, "update")


def test_each_range_is_fetched_once(spark):
    df = spark.range(100).selectExpr("id AS v")

    def fetch(request):
        low, high = request["range_start"] or 0, request["range_end"] or 100
        return [{"v": v} for v in range(int(low), int(high))]

    got = remote_extract(spark, fetch, df.schema, R.plan_ranges(df, "v", 4))
    assert sorted(r.v for r in got.collect()) == list(range(100)) and got.rdd.getNumPartitions() == 4

"""Batches of one wave share no parent, whatever the sizes of the parents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from recordsync.operators.waves import wave_report, with_load_waves
from recordsync.plans import relations
from recordsync.sources.tables import read_table


def check_plan(rows, size, expected):
    """``rows`` of id, parent, batch and wave keep every rule of a plan."""
    assert Counter(r[0] for r in rows) == Counter(expected)
    batches, waves, parents = Counter(r[2] for r in rows), defaultdict(set), defaultdict(set)
    assert sorted(batches) == list(range(len(batches)))
    assert all(n == size for b, n in batches.items() if b < len(batches) - 1)
    for _, parent, batch, wave in rows:
        waves[batch].add(wave)
        if parent is not None:
            parents[wave, parent].add(batch)
    assert all(len(w) == 1 for w in waves.values()) and all(len(b) == 1 for b in parents.values())
    used = {w for ws in waves.values() for w in ws}
    largest = max(Counter(r[1] for r in rows if r[1] is not None).values(), default=0)
    assert used == set(range(len(used))) and len(used) <= math.ceil(largest / size) + 1


@pytest.mark.parametrize("size", [1, 7, 50, 5000])
def test_rules_hold(spark, size):
    """A parent with a third of the records, many small ones, and records without one."""
    parents = [None if i % 4 == 0 else "hot" if i % 3 == 0 else f"p{i // 9}" for i in range(900)]
    rows = [(f"r{i}", p, "x") for i, p in enumerate(parents)]
    planned = with_load_waves(spark.createDataFrame(rows, "id string, parent string, name string"), "parent", batch_size=size)
    got = [(r["id"], r["parent"], r["batch_id"], r["wave"]) for r in planned.collect()]
    check_plan(got, size, [r[0] for r in rows])
    report = wave_report(planned).collect()
    assert [r["wave"] for r in report] == list(range(len(report))) and sum(r["records"] for r in report) == 900


def test_no_parents_and_no_records(spark):
    rows = spark.createDataFrame([("a", None), ("b", None)], "id string, parent string")
    assert {r["wave"] for r in with_load_waves(rows, "parent", batch_size=1).collect()} == {0}
    assert with_load_waves(rows.where("false"), "parent").collect() == []
    with pytest.raises(ValueError):
        with_load_waves(rows, "parent", batch_size=0)


def test_contact_plan(spark, small):
    live = read_table(spark, small, "contacts").where("NOT is_deleted")
    check_plan([tuple(r) for r in relations.contact_load_waves(spark, small).collect()], 200, [r[0] for r in live.select("id").collect()])

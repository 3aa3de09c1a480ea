"""Range rules on small made-up inputs: no row is ever lost or repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordsync.operators import ranges as R

UTC = dt.timezone.utc


def _ids(df, plan):
    return [r.range_id for r in R.assign_ranges(df, plan).orderBy("k").collect()]


def test_alpha_edges_counts():
    counts = {n: len(R.alpha_edges(n)) + 1 for n in (1, 2, 4, 5, 10, 13, 14, 30)}
    assert counts == {1: 1, 2: 2, 4: 5, 5: 6, 10: 13, 13: 13, 14: 26, 30: 26}


def test_time_edges_cut_to_second_and_open_ends(spark):
    rows = [(0, dt.datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=UTC)),
            (1, dt.datetime(2024, 1, 30, 23, 57, 12, 194062, tzinfo=UTC)),
            (2, None)]
    df = spark.createDataFrame(rows, "k int, t timestamp")
    plan = R.plan_ranges(df, "t", 10)
    assert all(e % 1_000_000 == 0 for e in plan.edges)
    assert _ids(df, plan) == [0, 9, 0]


def test_min_equals_max_keeps_rows(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(4)], "k int, v double")
    plan = R.plan_ranges(df, "v", 10)
    assert set(_ids(df, plan)) == {9}
    table = R.range_table(df, plan).collect()
    assert sum(r.row_count for r in table) == 4 and len(table) == 10


def test_all_null_and_empty(spark):
    df = spark.createDataFrame([(0, None), (1, None)], "k int, v double")
    plan = R.plan_ranges(df, "v", 10)
    assert plan.edges == () and _ids(df, plan) == [0, 0]
    empty = spark.createDataFrame([], "k int, v double")
    assert [tuple(r) for r in R.range_table(empty, R.plan_ranges(empty, "v", 4)).collect()] == [(0, None, None, 0)]


def test_one_range_and_more_ranges_than_rows(spark):
    df = spark.createDataFrame([(0, -3.0), (1, 7.0)], "k int, v double")
    assert _ids(df, R.plan_ranges(df, "v", 1)) == [0, 0]
    plan = R.plan_ranges(df, "v", 50)
    assert _ids(df, plan) == [0, 49]
    with pytest.raises(ValueError):
        R.plan_ranges(df, "v", 0)


def test_value_on_edge_goes_up(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 5.0), (2, 10.0)], "k int, v double")
    assert _ids(df, R.plan_ranges(df, "v", 2)) == [0, 1, 1]


def test_strings_binary_order(spark):
    # made-up names chosen to sit around the letter edges
    names = ["", "001", "Acme", "Beta", "Cedar", "Zeta", "acme", "Ærø", None]
    df = spark.createDataFrame(list(enumerate(names)), "k int, s string")
    ids = _ids(df, R.plan_ranges(df, "s", 10, kind="string"))
    assert ids == [0, 0, 0, 0, 1, 12, 12, 12, 0]


def test_dates_and_sub_second_span(spark):
    d = spark.createDataFrame([(0, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 13))], "k int, d date")
    plan = R.plan_ranges(d, "d", 12)
    assert _ids(d, plan) == [0, 11]
    t = spark.createDataFrame([(0, dt.datetime(2024, 1, 1, 0, 0, 0, 100, tzinfo=UTC)),
                               (1, dt.datetime(2024, 1, 1, 0, 0, 0, 900, tzinfo=UTC))], "k int, t timestamp")
    plan = R.plan_ranges(t, "t", 10)
    # every edge is cut down to the same whole second, below both values
    assert set(plan.edges) == {1704067200 * 1_000_000}
    assert _ids(t, plan) == [9, 9]


def test_range_filter_partitions_non_null_rows(spark):
    df = spark.range(0, 200).select(F.col("id").alias("k"), (F.col("id") * 1.5 - 40).alias("v"))
    df = df.union(spark.createDataFrame([(999, None)], "k bigint, v double"))
    plan = R.plan_ranges(df, "v", 7)
    seen = []
    for k in range(plan.num_ranges):
        seen += [r.k for r in df.where(R.range_filter(plan, k)).collect()]
    assert sorted(seen) == list(range(200))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), max_size=30), st.integers(1, 12))
def test_every_row_in_exactly_one_range(spark, values, n):
    df = spark.createDataFrame(list(enumerate(values)), "k int, v double")
    plan = R.plan_ranges(df, "v", n)
    ids = _ids(df, plan)
    assert len(ids) == len(values)
    assert all(0 <= i < plan.num_ranges for i in ids)
    assert sum(r.row_count for r in R.range_table(df, plan).collect()) == len(values)


def test_predicate_text_forms():
    # made-up edges: a text edge with a quote, a date edge and a number edge
    text = R.plan_from_edges("Name", "string", ["O'Neil"])
    assert R.predicate_text(text, 0) == "(Name < 'O\\'Neil' OR Name = null)"
    assert R.predicate_text(text, 1) == "(Name >= 'O\\'Neil')"
    days = R.plan_from_edges("CloseDate", "date", [19723, 19733])
    assert R.predicate_text(days, 1) == "(CloseDate >= 2024-01-01 AND CloseDate < 2024-01-11)"
    nums = R.plan_from_edges("Amount", "number", [1.5])
    assert R.predicate_text(nums, 1) == "(Amount >= 1.5)"
    assert R.predicate_text(R.plan_from_edges("X", "number", []), 0) == ""


def test_five_thousand_ranges(spark):
    df = spark.range(0, 50_000, 10).select(F.col("id").alias("v"))
    plan = R.RangePlan("v", "number", tuple(float(10 * i) for i in range(1, 5000)))
    assert R.assign_ranges(df, plan).where("range_id * 10 <> v").count() == 0

"""Ranges from stored sketches stay balanced, and a repeated run counts its rows once."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from itertools import groupby

from recordsync.operators.growing import GrowingRanges
from recordsync.plans import extracts
from recordsync.sources.tables import read_table

UTC = dt.timezone.utc


def check(rows, times, n):
    """Every month has all ranges, its total, and edges near the true quantiles."""
    times = sorted(times)
    months = {t.date().replace(day=1) for t in times}
    by_month = {m: list(g) for m, g in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0])}
    assert set(by_month) == months
    for month, ranges in by_month.items():
        after = (month + dt.timedelta(32)).replace(day=1)
        seen = times[: bisect_left(times, dt.datetime(after.year, after.month, 1, tzinfo=UTC))]
        assert [r[1] for r in ranges] == list(range(n)) and {r[4] for r in ranges} == {len(seen)}
        ends = [r[3] and r[3].astimezone(UTC) for r in ranges]
        assert ranges[0][2] is None and ends[-1] is None
        assert [r[2] and r[2].astimezone(UTC) for r in ranges[1:]] == ends[:-1] == sorted(ends[:-1])
        slack = 0.01 * len(seen) + 1
        for i, edge in enumerate(ends[:-1], 1):
            assert bisect_left(seen, edge) <= i * len(seen) / n + slack
            assert bisect_right(seen, edge) >= i * len(seen) / n - slack


def test_activity_ranges(spark, small):
    times = [r[0].astimezone(UTC) for r in read_table(spark, small, "activities").select("created_date").collect()]
    check([tuple(r) for r in extracts.growing_extract_ranges(spark, small).collect()], times, 16)


def test_months_are_added_one_by_one(spark, scratch):
    """A third of all rows at one instant, a month run twice, and a month without rows."""
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    times = [start + dt.timedelta(hours=i * 7 % 2200) for i in range(4000)] + [start + dt.timedelta(days=40)] * 2000
    times = [t for t in times if t.month != 3] + [start + dt.timedelta(days=100)]
    rows = spark.createDataFrame([(t,) for t in times], "at timestamp")
    kept = GrowingRanges(spark, scratch, "at")
    assert kept.ranges(5).collect() == []
    kept.add(rows.where("at < '2024-02-01'").limit(10))  # a run that stopped short
    kept.add(rows.where("at < '2024-02-01'"))
    first = kept.ranges(5).collect()
    kept.add(rows.where("at >= '2024-02-01'"))
    final = kept.ranges(5).collect()
    assert set(first) < set(final)
    check([tuple(r) for r in final], times, 5)

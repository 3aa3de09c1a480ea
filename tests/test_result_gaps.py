"""Gaps of landed query results against the pages that were left out."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from recordsync.sources.result_gaps import result_gaps

SCHEMA = "page_id long, object_name string, query_text string, fetched_at timestamp, body string"
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def pages_of(result: int, total: int, size: int, query: str = "SELECT Id FROM Account"):
    """All pages of one made-up result, with the offset of each."""
    out = []
    for offset in range(0, max(total, 1), size):
        end = min(offset + size, total)
        body = {"totalSize": total, "done": end == total, "records": [{"Id": str(i)} for i in range(offset, end)]}
        if end < total:
            body["nextRecordsUrl"] = f"/query/r{result}-{end}"
        page = result * 1000 + offset // size
        out.append((offset, (page, "Account", query, START + dt.timedelta(minutes=page), json.dumps(body))))
    return out


def found(spark, rows):
    return sorted((tuple(r)[2:] for r in result_gaps(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


def test_missing_and_damaged_pages_are_found(spark):
    rng, rows, want = random.Random(2), [], []
    for result in range(1, 25):
        total = rng.choice([47, 47, 60, 81])
        lost = set()
        for offset, row in pages_of(result, total, 10):
            # The second page always lands, so that the result's cursor is known.
            kind = "whole" if offset == 10 else rng.choice(["whole", "whole", "missing", "cut"])
            if kind == "whole":
                rows += [row] * rng.randint(1, 2)
                continue
            lost.update(range(offset, min(offset + 10, total)))
            if kind == "cut":
                rows.append((*row[:4], row[4][:-5]))
        for at in sorted(lost):
            if at - 1 not in lost:
                until = next(i for i in range(at, total + 1) if i not in lost)
                want.append((at, until - at, f"/query/r{result}-{at}" if at else None))
    rng.shuffle(rows)
    assert found(spark, rows) == sorted(want, key=str)


def test_results_without_a_cursor(spark):
    whole = [pages_of(1, 5, 10, "a")[0][1], pages_of(2, 0, 10, "b")[0][1]]
    assert found(spark, whole) == [] and found(spark, []) == []
    cut = pages_of(3, 7, 10, "c")[0][1]
    assert found(spark, [*whole, (*cut[:4], cut[4][:40])]) == [(0, 7, None)]
    assert found(spark, [*whole, (*cut[:4], '{"tot')]) == [(0, None, None)]
    only_last = pages_of(4, 25, 10, "d")[-1][1]
    assert found(spark, [*whole, only_last]) == [(0, 20, None)]

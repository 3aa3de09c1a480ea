"""Column functions on small made-up values."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from recordsync.functions.envelope import strip_envelope_json
from recordsync.functions.messages import join_error_messages
from recordsync.functions.text import whole_number

UTC = dt.timezone.utc


def test_error_messages(spark):
    rows = [
        ([{"message": "a"}, {"message": "b"}],),
        ([{"message": "a"}, {"message": None}],),
        ([],),
        (None,),
        ([{"message": None}],),
    ]
    df = spark.createDataFrame(rows, "errors array<struct<message:string>>")
    got = [r[0] for r in df.select(join_error_messages(F.col("errors"))).collect()]
    assert got == ["a; b", "a; Unknown error", "", "", "Unknown error"]


def test_long_envelope_values_and_whole_numbers(spark):
    """The record is made up for the test."""
    raw = json.dumps({"attributes": {"url": "x" * 100_000}, "Id": "1"}, separators=(",", ":"))
    df = spark.createDataFrame([(raw, 1234567890123456789), (raw, 7)], "raw string, n long")
    rows = df.select(strip_envelope_json(F.col("raw")).alias("r"), whole_number(F.col("n"), 4).alias("n")).collect()
    assert [(json.loads(r.r), r.n) for r in rows] == [({"Id": "1"}, "1234567890123456789"), ({"Id": "1"}, "0007")]

"""Record decoding jobs against result SQL and brute-force Python."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pyarrow.parquet as pq
import pytest

from recordsync.functions.envelope import strip_envelope_text


def _drop_envelopes(value):
    if isinstance(value, dict):
        return {k: _drop_envelopes(v) for k, v in value.items() if k != "attributes"}
    if isinstance(value, list):
        return [_drop_envelopes(v) for v in value]
    return value


def test_strip_envelope_small_cases():
    # made-up records for the test
    assert json.loads(strip_envelope_text('{"attributes": {"type": "A"}, "a": [{"attributes": 1, "b": null}], "c": 1.50}'),
                      parse_float=decimal.Decimal) == {"a": [{"b": None}], "c": decimal.Decimal("1.50")}
    assert strip_envelope_text("{bad") is None


def test_strip_envelope_fast_and_fallback_paths(spark):
    from pyspark.sql import functions as F

    from recordsync.functions.envelope import strip_envelope

    # made-up records: flat envelopes (JVM path), a nested and a null envelope (Python path)
    docs = [
        '{"attributes":{"type":"A","url":"/x"},"Id":"1","O":{"Name":"n","attributes":{"type":"U"}}}',
        '{"L":[{"attributes":{"type":"C"},"Id":"2"},{"Id":"3","attributes":{}}],"N":null,"V":1.50}',
        '{"Id":"4","attributes":{"type":"A","meta":{"deep":true}}}',
        '{"Id":"5","attributes":null,"S":"say \\"attributes\\":{} here"}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "d string").select(F.to_json(F.parse_json("d")).alias("t"))
    got = [json.loads(r[0], parse_float=decimal.Decimal) for r in df.select(strip_envelope(F.col("t"))).collect()]
    assert got == [
        {"Id": "1", "O": {"Name": "n"}},
        {"L": [{"Id": "2"}, {"Id": "3"}], "N": None, "V": decimal.Decimal("1.50")},
        {"Id": "4"},
        {"Id": "5", "S": 'say "attributes":{} here'},
    ]

"""Removing the ``attributes`` envelope from raw records at every depth.

Spark has no built-in that drops a member by name from arbitrary nested JSON.
Envelopes are flat objects of scalar members, so on compact JSON text a JVM
regular expression removes them; only a record in which an ``attributes``
member survives (a nested or non-object envelope) goes to a vectorised pandas
UDF, which parses it and removes the member at every depth.  Numbers keep their
exact decimal text; member order and white space are not preserved.
"""

from __future__ import annotations

import decimal
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync import workspace

# The UDF runs on executors; ship this module's code with it.
workspace.ship_by_value(__name__)

ENVELOPE = "attributes"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SCALAR = r"(?:" + _STRING + r"|null|true|false|-?[0-9][0-9.eE+-]*)"
_MEMBER = _STRING + ":" + _SCALAR
_FLAT_OBJECT = r"\{(?:" + _MEMBER + r"(?:," + _MEMBER + r")*)?\}"
_KEY = '"' + ENVELOPE + '":'


def _strip(value):
    if isinstance(value, dict):
        return {k: _strip(v) for k, v in value.items() if k != ENVELOPE}
    if isinstance(value, list):
        return [_strip(v) for v in value]
    return value


def _dump(value) -> str:
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, (int, decimal.Decimal)):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_dump(v) for v in value) + "]"
    return json.dumps(value)


def strip_envelope_text(text: str | None) -> str | None:
    """The JSON text with every ``attributes`` member removed; invalid JSON gives None."""
    if text is None:
        return None
    try:
        parsed = json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return _dump(_strip(parsed))


@F.pandas_udf(T.StringType())
def strip_envelope_json(texts: pd.Series) -> pd.Series:
    return texts.map(strip_envelope_text)


def strip_envelope(text: Column) -> Column:
    """Compact record JSON with every ``attributes`` member removed.

    Flat envelopes are removed in the JVM; the Python helper receives text only
    for records where an envelope member survives, and null otherwise.
    """
    after_first = F.regexp_replace(text, "," + _KEY + _FLAT_OBJECT, "")
    fast = F.regexp_replace(after_first, _KEY + _FLAT_OBJECT + ",?", "")
    leftover = fast.contains(_KEY)
    return F.coalesce(strip_envelope_json(F.when(leftover, text)), F.when(~leftover, fast))

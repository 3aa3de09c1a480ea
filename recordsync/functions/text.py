"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a value.
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove outer white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(col, _OUTER_WS, "")


def is_blank(col: Column) -> Column:
    """True when the value is null or empty once outer white space is removed."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def whole_number(value: Column, width: int) -> Column:
    """``value`` as text of at least ``width`` digits; longer numbers keep all their digits."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), F.lit("0"))

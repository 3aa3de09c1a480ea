"""Cutting a field into ranges without losing rows.

A range plan is a short sorted list of interior edges for one field.  A row's
``range_id`` is the number of edges at or below its value, so every row lands in
exactly one range: the first and last ranges are open-ended, and a null value
goes to range 0.  With no edges (one range, or no bounds) everything is range 0.

Edge rules by the field's kind:

* timestamp: ``lo + floor((hi - lo) * i / n)`` microseconds, cut down to the
  whole second;
* date: ``lo + floor((hi - lo) * i / n)`` days;
* time of day (text ``HH:mm:ss``, fraction and ``Z`` optional): the same in seconds
  since midnight;
* number: ``lo + ((hi - lo) / n) * i`` in double arithmetic, in that order;
* text and ids: capital letters at alphabet positions ``step``, ``2 * step``, ...
  below 26 with ``step = max(1, 26 div n)``, compared in binary order.

Only the two bounds and the edges reach the driver; labelling and counting run
as one scan and one partial aggregation on the executors.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync.functions.types import TYPE_CLASSES

# The capital letters A to Z in order; the text range rule steps through them.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KINDS = ("timestamp", "timestamp_ntz", "date", "time", "number", "string")
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?Z?\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


@dataclasses.dataclass(frozen=True)
class RangePlan:
    """Interior edges of one field.  ``edges`` hold epoch microseconds for
    timestamps, epoch days for dates, seconds since midnight for times of day,
    floats for numbers and letters for text."""

    field: str
    kind: str
    edges: tuple
    lo: object = None
    hi: object = None

    @property
    def num_ranges(self) -> int:
        return len(self.edges) + 1

    def to_json(self) -> dict:
        return dataclasses.asdict(self)

    @staticmethod
    def from_json(data: dict) -> "RangePlan":
        return RangePlan(data["field"], data["kind"], tuple(data["edges"]), data.get("lo"), data.get("hi"))


def kind_of(dtype: T.DataType) -> str:
    """Range kind of a Spark column type."""
    if isinstance(dtype, T.TimestampType):
        return "timestamp"
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp_ntz"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return "number"
    return "string"


def kind_for_type(declared: str | None) -> str:
    """Range kind of a field's declared type, for values that carry no type of their own."""
    if TYPE_CLASSES.get(declared) == "datetime":
        return {"datetime": "timestamp"}.get(declared, declared)
    return "number" if TYPE_CLASSES.get(declared) == "number" else "string"


def key_column(col: Column, kind: str) -> Column:
    """The comparable key of a value: micros, days, double or text."""
    if kind == "timestamp":
        return F.unix_micros(col)
    if kind == "timestamp_ntz":
        return _ntz_micros(col)
    if kind == "date":
        return F.unix_date(col)
    if kind == "time":
        return _seconds_of_day(col)
    if kind == "number":
        return col.cast("double")
    return col.cast("string")


def _seconds_of_day(text: Column) -> Column:
    """Whole seconds since midnight of time-of-day text; any other text gives null."""
    hours, minutes, seconds = (F.substring(text, at, 2).try_cast("int") for at in (1, 4, 7))
    return F.when(text.rlike(TIME_OF_DAY), hours * 3600 + minutes * 60 + seconds)


def _time_text(seconds: Column) -> Column:
    parts = (F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    return F.format_string("%02d:%02d:%02d.000", *(part.cast("int") for part in parts))


def _ntz_micros(col: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col)


def _edge_literal(edge, kind: str) -> Column:
    """An edge as a literal of the column's own type (foldable, so it pushes down)."""
    if kind == "timestamp":
        return F.timestamp_micros(F.lit(int(edge)))
    if kind == "timestamp_ntz":
        return F.timestamp_add("MICROSECOND", F.lit(int(edge)), F.expr(_EPOCH_NTZ))
    if kind == "date":
        return F.date_from_unix_date(F.lit(int(edge)))
    if kind == "time":
        return F.lit(int(edge))
    if kind == "number":
        return F.lit(float(edge))
    return F.lit(str(edge))


def _typed_value(col: Column, kind: str) -> Column:
    return key_column(col, kind) if kind in ("number", "time") else col


# ---------------------------------------------------------------- edge rules


def time_edges(lo_micros: int | None, hi_micros: int | None, n: int) -> tuple[int, ...]:
    """Equal-width interior edges in microseconds, each cut down to its second."""
    _check_n(n)
    if lo_micros is None or hi_micros is None:
        return ()
    span = hi_micros - lo_micros
    edges = []
    for i in range(1, n):
        e = lo_micros + (span * i) // n
        edges.append(e - e % 1_000_000)
    return tuple(edges)


def whole_edges(lo: int | None, hi: int | None, n: int) -> tuple[int, ...]:
    """Equal-width interior edges in whole days (dates) or seconds (times of day)."""
    _check_n(n)
    if lo is None or hi is None:
        return ()
    return tuple(lo + ((hi - lo) * i) // n for i in range(1, n))


def number_edges(lo: float | None, hi: float | None, n: int) -> tuple[float, ...]:
    """Equal-width interior edges: ``lo + ((hi - lo) / n) * i`` in doubles."""
    _check_n(n)
    if lo is None or hi is None or math.isnan(lo) or math.isnan(hi):
        return ()
    step = (float(hi) - float(lo)) / n
    return tuple(float(lo) + step * i for i in range(1, n))


def alpha_edges(n: int) -> tuple[str, ...]:
    """Capital letters at positions step, 2*step, ... below 26; bounds are not used."""
    _check_n(n)
    step = max(1, len(ALPHABET) // n)
    return tuple(ALPHABET[i] for i in range(step, len(ALPHABET), step))


def _check_n(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"number of ranges must be a positive integer, got {n!r}")


# ---------------------------------------------------------------- planning


def bounds(df: DataFrame, field: str, kind: str | None = None) -> tuple:
    """Least and greatest non-null key of ``field`` (one aggregation job)."""
    kind = kind or kind_of(df.schema[field].dataType)
    key = key_column(F.col(field), kind)
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def plan_ranges(df: DataFrame, field: str, n: int, kind: str | None = None) -> RangePlan:
    """Plan ``n`` ranges of ``field`` over the rows of ``df`` (after any filter)."""
    _check_n(n)
    kind = kind or kind_of(df.schema[field].dataType)
    if kind not in KINDS:
        raise ValueError(f"unknown range kind {kind!r}")
    if kind == "string":
        return RangePlan(field, kind, alpha_edges(n))
    if n == 1:
        return RangePlan(field, kind, ())
    lo, hi = bounds(df, field, kind)
    return plan_from_bounds(field, kind, lo, hi, n)


def plan_from_bounds(field: str, kind: str, lo, hi, n: int) -> RangePlan:
    """Plan ``n`` ranges between known least and greatest keys; text needs none."""
    if kind == "string":
        return RangePlan(field, kind, alpha_edges(n))
    if kind in ("timestamp", "timestamp_ntz"):
        edges = time_edges(lo, hi, n)
    elif kind in ("date", "time"):
        edges = whole_edges(lo, hi, n)
    else:
        edges = number_edges(lo, hi, n)
    return RangePlan(field, kind, edges, lo, hi)


def plan_from_edges(field: str, kind: str, edges) -> RangePlan:
    """A plan with given edges, e.g. from quantiles or a recorded first run."""
    return RangePlan(field, kind, tuple(sorted(edges)))


def balanced_plan(df: DataFrame, field: str, n: int, accuracy: int = 10_000) -> RangePlan:
    """Edges at the approximate i/n quantiles, for ranges of nearly equal count.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them,
    so the plan costs one partial aggregation whatever the skew of the field.
    """
    _check_n(n)
    kind = kind_of(df.schema[field].dataType)
    if n == 1:
        return RangePlan(field, kind, ())
    key = key_column(F.col(field), kind)
    levels = [i / n for i in range(1, n)]
    row = df.agg(F.percentile_approx(key, levels, accuracy).alias("q")).first()
    if row["q"] is None:
        return RangePlan(field, kind, ())
    return RangePlan(field, kind, tuple(sorted(row["q"])))


# ---------------------------------------------------------------- labelling


def range_id(col: Column, plan: RangePlan) -> Column:
    """Number of edges at or below the value; null values get 0.

    The edges are one array literal, so the plan does not deepen with their number.
    """
    if not plan.edges:
        return F.lit(0)
    edge_type = {"number": float, "string": str}.get(plan.kind, int)
    key = key_column(col, plan.kind)
    below = F.filter(F.array(*(F.lit(edge_type(e)) for e in plan.edges)), lambda edge: edge <= key)
    return F.when(key.isNull(), 0).otherwise(F.size(below)).cast("int")


def assign_ranges(df: DataFrame, plan: RangePlan, name: str = "range_id") -> DataFrame:
    """Label each row of ``df`` with its range."""
    return df.withColumn(name, range_id(F.col(plan.field), plan))


def range_filter(plan: RangePlan, k: int, include_nulls: bool = False) -> Column:
    """Predicate for range ``k``: ``e_k <= value < e_(k+1)`` with open ends.

    The literals have the column's own type, so Parquet sources get the bounds as
    pushed filters.  Nulls qualify only when ``include_nulls`` and ``k == 0``.
    """
    if not 0 <= k < plan.num_ranges:
        raise ValueError(f"range {k} outside 0..{plan.num_ranges - 1}")
    value = _typed_value(F.col(plan.field), plan.kind)
    cond = value.isNotNull()
    if k > 0:
        cond = cond & (value >= _edge_literal(plan.edges[k - 1], plan.kind))
    if k < len(plan.edges):
        cond = cond & (value < _edge_literal(plan.edges[k], plan.kind))
    if include_nulls and k == 0:
        cond = cond | value.isNull()
    return cond


def edge_text(plan: RangePlan, edge) -> str:
    """An edge as the service writes values of its kind."""
    if plan.kind in ("timestamp", "timestamp_ntz"):
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(edge) // 1_000_000)
        return t.strftime("%Y-%m-%dT%H:%M:%S.000Z")
    if plan.kind == "date":
        return (dt.date(1970, 1, 1) + dt.timedelta(days=int(edge))).isoformat()
    if plan.kind == "time":
        return (dt.datetime.min + dt.timedelta(seconds=int(edge))).strftime("%H:%M:%S.000Z")
    return repr(float(edge)) if plan.kind == "number" else str(edge)


def predicate_text(plan: RangePlan, k: int, field_name: str | None = None) -> str:
    """Range ``k`` as filter text for an external source, parenthesised.

    Timestamps are written as service literals, numbers bare, text quoted with
    embedded quotes escaped.  The caller combines it with its own filter.
    """
    name = field_name or plan.field

    def lit(edge):
        text = edge_text(plan, edge)
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" if plan.kind == "string" else text

    parts = []
    if k > 0:
        parts.append(f"{name} >= {lit(plan.edges[k - 1])}")
    if k < len(plan.edges):
        parts.append(f"{name} < {lit(plan.edges[k])}")
    if not parts:
        return ""
    text = " AND ".join(parts)
    if k == 0:
        text = f"{text} OR {name} = null"
    return f"({text})"


# ---------------------------------------------------------------- range tables


def _edge_type(kind: str) -> str:
    return {"timestamp": "timestamp", "timestamp_ntz": "timestamp_ntz", "date": "date", "number": "double"}.get(kind, "string")


def edges_frame(spark: SparkSession, plan: RangePlan) -> DataFrame:
    """One row per range: ``range_id``, ``range_start`` (null for 0), ``range_end`` (null for the last)."""
    raw_type = {"timestamp": "bigint", "timestamp_ntz": "bigint", "date": "int", "time": "int", "number": "double"}.get(plan.kind, "string")
    edges = list(plan.edges)
    rows = [
        (k, edges[k - 1] if k > 0 else None, edges[k] if k < len(edges) else None)
        for k in range(plan.num_ranges)
    ]
    frame = spark.createDataFrame(rows, f"range_id int, s {raw_type}, e {raw_type}")

    def conv(c: str) -> Column:
        col = F.col(c)
        if plan.kind == "timestamp":
            return F.timestamp_micros(col)
        if plan.kind == "timestamp_ntz":
            return F.timestamp_add("MICROSECOND", col, F.expr(_EPOCH_NTZ))
        if plan.kind == "date":
            return F.date_from_unix_date(col)
        if plan.kind == "time":
            return _time_text(col)
        return col

    return frame.select(
        "range_id",
        F.when(F.col("s").isNotNull(), conv("s")).cast(_edge_type(plan.kind)).alias("range_start"),
        F.when(F.col("e").isNotNull(), conv("e")).cast(_edge_type(plan.kind)).alias("range_end"),
    )


def range_counts(labelled: DataFrame, name: str = "range_id") -> DataFrame:
    """Rows per range of a labelled DataFrame (partial aggregation, no skew)."""
    return labelled.groupBy(name).agg(F.count(F.lit(1)).alias("row_count"))


def range_table(df: DataFrame, plan: RangePlan) -> DataFrame:
    """Every range of ``plan`` with its bounds and row count, empty ranges included."""
    spark = df.sparkSession
    counts = range_counts(df.select(range_id(F.col(plan.field), plan).alias("range_id")))
    frame = edges_frame(spark, plan)
    return (
        frame.join(F.broadcast(counts), "range_id", "left")
        .select(
            "range_id",
            "range_start",
            "range_end",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        )
        .orderBy("range_id")
    )

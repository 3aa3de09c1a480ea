"""Ranges of raw record members, chosen by the declared type of each field.

Raw values carry no type, so the field catalog names the rule.  Records are taken
apart into one row per declared member once; bounds and counts are partial
aggregations.  Only one row of bounds per field reaches the driver, and the service
limits the number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsync.functions.numbers import coerce_double
from recordsync.functions.timestamps import parse_service_date, parse_service_timestamp
from recordsync.functions.types import TYPE_CLASSES
from recordsync.operators import ranges as R

FIELD = ["object_name", "field_name"]


def _member_keys(value: Column, declared: Column) -> dict[str, Column]:
    """The comparable key of a raw value by its declared type: a double, a whole number or text."""
    kind = F.schema_of_variant(value)
    raw = F.try_variant_get(value, "$", "string")
    text = F.when(kind == "STRING", raw)
    numbers = [name for name, cls in TYPE_CLASSES.items() if cls == "number"]
    times = [name for name, cls in TYPE_CLASSES.items() if cls == "datetime"]
    is_number, is_time = (F.coalesce(declared.isin(names), F.lit(False)) for names in (numbers, times))
    whole = (
        F.when(declared == "datetime", R.key_column(parse_service_timestamp(text), "timestamp"))
        .when(declared == "date", R.key_column(parse_service_date(text), "date"))
        .when(declared == "time", R.key_column(text, "time"))
    )
    return {
        "number": F.when(is_number, coerce_double(value)),
        "whole": whole.cast("bigint"),
        "text": F.when(~is_number & ~is_time & kind.isin("STRING", "BOOLEAN"), raw),
    }


def declared_range_plan(records: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """Every range of every declared field with a value, with its edges as text and row count.

    ``records`` has ``object_name`` and a VARIANT ``rec``; ``catalog`` has one row per
    declared field.  A record without a usable value counts in range 0.
    """
    spark = records.sparkSession
    members = records.select(
        "object_name", F.explode(F.try_variant_get("rec", "$", "map<string,variant>")).alias("field_name", "_value")
    )
    typed = members.join(F.broadcast(catalog.select(*FIELD, "field_type")), FIELD)
    keys = _member_keys(F.col("_value"), F.col("field_type"))
    keyed = typed.select(*FIELD, *[key.alias(name) for name, key in keys.items()]).where(
        "number IS NOT NULL OR whole IS NOT NULL OR text IS NOT NULL"
    )
    bounds = keyed.groupBy(*FIELD).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("number", "whole") for f in (F.min, F.max)])
    sizes = records.groupBy("object_name").agg(F.count(F.lit(1)).alias("_records"))
    fields = bounds.join(catalog, FIELD).join(sizes, "object_name").collect()

    planned, edges = [], []
    for f in fields:
        kind = R.kind_for_type(f["field_type"])
        form = {"number": "number", "string": "text"}.get(kind, "whole")
        lo, hi = (None, None) if form == "text" else (f[f"min_{form}"], f[f"max_{form}"])
        plan = R.plan_from_bounds(f["field_name"], kind, lo, hi, n)
        edges.append((f["object_name"], f["field_name"], *(list(plan.edges) if form == c else None for c in keys)))
        texts = [None, *(R.edge_text(plan, e) for e in plan.edges), None]
        for k in range(plan.num_ranges):
            planned.append((f["object_name"], f["field_name"], f["type_class"], k, texts[k], texts[k + 1], f["_records"]))
    edge_table = spark.createDataFrame(
        edges, "object_name string, field_name string, number_edges array<double>, whole_edges array<bigint>, text_edges array<string>"
    )
    plan_table = spark.createDataFrame(
        planned, "object_name string, field_name string, type_class string, range_id int, range_start string, range_end string, _records bigint"
    )

    def below(name: str) -> Column:
        return F.size(F.filter(f"{name}_edges", lambda edge: edge <= F.col(name)))

    label = F.when(F.col("number").isNotNull(), below("number")).when(F.col("whole").isNotNull(), below("whole")).otherwise(below("text"))
    counts = keyed.join(F.broadcast(edge_table), FIELD).groupBy(*FIELD, label.alias("range_id")).agg(F.count(F.lit(1)).alias("_rows"))
    above = counts.where("range_id > 0").groupBy(*FIELD).agg(F.sum("_rows").alias("_above"))
    filled = plan_table.join(counts, [*FIELD, "range_id"], "left").join(above, FIELD, "left")
    first = F.col("_records") - F.coalesce("_above", F.lit(0))
    return filled.select(
        *FIELD, "type_class", "range_id", "range_start", "range_end",
        F.when(F.col("range_id") == 0, first).otherwise(F.coalesce("_rows", F.lit(0))).cast("bigint").alias("row_count"),
    )

"""Schemas inferred from landed records, for objects that no describe declares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsync.functions.numbers import coerce_long, variant_is_number

#: The record member that describes the record itself.
ENVELOPE = "attributes"


def value_kind(value: Column) -> Column:
    """Kind of a JSON value; numbers are ``bigint`` if whole and within 64 bits, null has none."""
    kind = F.schema_of_variant(value)
    return (
        F.when(variant_is_number(value), F.when(coerce_long(value).isNotNull(), "bigint").otherwise("double"))
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
    )


def inferred_schema(records: DataFrame) -> DataFrame:
    """``object_name, field_name, record_count, null_count, inferred_type`` of every top-level member.

    ``records`` holds ``object_name`` and ``rec``, a variant.  Members whose values are of
    several kinds are ``mixed``, those that are always null ``void``.
    """
    members = records.select(
        "object_name", F.explode(F.try_variant_get("rec", "$", "map<string,variant>")).alias("field_name", "value")
    ).where(F.col("field_name") != ENVELOPE)
    kinds = members.select("object_name", "field_name", value_kind(F.col("value")).alias("kind"))
    found = kinds.groupBy("object_name", "field_name").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("kind").isNull()).alias("null_count"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),  # of six kinds at most
    )
    inferred = (
        F.when(F.size("kinds") == 0, "void")
        .when(F.size("kinds") == 1, F.get("kinds", F.lit(0)))
        .when(F.col("kinds") == F.array(F.lit("bigint"), F.lit("double")), "double")
        .otherwise("mixed")
    )
    return found.select("object_name", "field_name", "record_count", "null_count", inferred.alias("inferred_type"))


def compared_with_declared(inferred: DataFrame, catalog: DataFrame) -> DataFrame:
    """``inferred`` with the ``declared_type`` of the field catalog and whether it ``agrees``, null if undeclared."""
    declared = catalog.select("object_name", "field_name", F.col("field_type").alias("declared_type"), "type_class")
    kind, type_name = F.col("inferred_type"), F.col("declared_type")
    agrees = (
        F.when(type_name.isNull(), F.lit(None).cast("boolean"))
        .when(kind == "void", True)
        .when(type_name == "int", kind == "bigint")
        .when(F.col("type_class") == "number", kind.isin("bigint", "double"))
        .when(type_name == "boolean", kind == "boolean")
        .otherwise(kind == "string")
    )
    return inferred.join(declared, ["object_name", "field_name"], "left").select(*inferred.columns, "declared_type", agrees.alias("agrees"))

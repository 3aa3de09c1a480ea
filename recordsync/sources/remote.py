"""Partitioned extract from an external service through a caller-supplied ``fetch``.

The range plan is computed on the driver from the bounds the caller supplies
(or from no bounds for text fields).  ``spark.range(n, numPartitions=n)`` gives
one task per range, and ``mapInArrow`` calls ``fetch`` on the executor with a
request describing that range.  Records stream back as Arrow batches in the
declared schema, so nothing is inferred and nothing passes through the driver.

``fetch(request) -> Iterable[dict]`` receives a dict with ``fields``, ``where``
(the caller's filter text), ``range_id``, ``range_start`` and ``range_end``
(typed values, None for open ends), and ``predicate`` (the caller's filter and
the range rendered as filter text).  Any exception fails the task, which Spark
retries; a fetch must therefore be safe to repeat.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from recordsync import workspace
from recordsync.operators import ranges as R

# The range function runs on executors; ship this module's code with it.
workspace.ship_by_value(__name__)


def _edge_value(edge, kind: str):
    if edge is None:
        return None
    if kind in ("timestamp", "timestamp_ntz"):
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(edge))
    if kind == "date":
        return dt.date(1970, 1, 1) + dt.timedelta(days=int(edge))
    return edge


def range_requests(plan: R.RangePlan, fields: list[str], where: str | None, field_name: str | None = None) -> list[dict]:
    edges = list(plan.edges)
    out = []
    for k in range(plan.num_ranges):
        rng = R.predicate_text(plan, k, field_name)
        predicate = " AND ".join(p for p in [f"({where})" if where else "", rng] if p)
        out.append({
            "fields": list(fields),
            "where": where,
            "range_id": k,
            "range_start": _edge_value(edges[k - 1], plan.kind) if k > 0 else None,
            "range_end": _edge_value(edges[k], plan.kind) if k < len(edges) else None,
            "predicate": predicate,
        })
    return out


def remote_extract(
    spark: SparkSession,
    fetch: Callable[[dict], Iterable[dict]],
    schema: T.StructType,
    plan: R.RangePlan,
    where: str | None = None,
    field_name: str | None = None,
) -> DataFrame:
    """Rows of every range fetched by its own task, with ``range_id``, in ``schema``."""
    requests = range_requests(plan, schema.fieldNames(), where, field_name)
    out_schema = T.StructType(list(schema.fields) + [T.StructField("range_id", T.IntegerType(), False)])
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def run(batches):
        for batch in batches:
            for k in batch.column("id").to_pylist():
                request = requests[int(k)]
                rows = []
                for record in fetch(request):
                    rows.append({**{n: record.get(n) for n in names[:-1]}, "range_id": int(k)})
                    if len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    n = plan.num_ranges
    return spark.range(0, n, 1, n).mapInArrow(run, out_schema).select(*names).withColumn(
        "range_id", F.col("range_id").cast("int")
    )

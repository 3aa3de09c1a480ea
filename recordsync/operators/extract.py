"""Extracting records from a source table or service.

* :func:`extract` selects fields under a filter with a declared schema.
* :func:`extract_partitioned` labels every row with its range of a field, with
  bounds taken after the filter, so the union of the ranges is the extract.
* :func:`union_slices` concatenates separately extracted slices.
* :func:`export_parquet` writes an extract as Parquet split by range, each run
  a new version behind a pointer (:func:`read_export` reads the current one).
* :class:`RestartableExtract` writes an extract range by range and resumes a
  stopped run without writing any range twice.
* :class:`IncrementalExtract` extracts rows changed after a stored watermark.

Filters and selections are plain Column expressions, so Catalyst pushes them
to the Parquet scan; nothing is collected except bounds and edges.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync import workspace
from recordsync.operators import ranges as R


def _as_column(where) -> Column | None:
    if where is None or isinstance(where, Column):
        return where
    return F.expr(where)


def extract(
    source: DataFrame,
    fields: list[str] | None = None,
    where=None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows of ``source`` matching ``where`` with ``fields`` in select order.

    ``schema`` declares the output types; a column whose source type differs is
    cast with an ANSI cast, which fails loudly rather than inventing values.
    An extract that matches nothing keeps its selected columns and types.
    """
    df = source
    cond = _as_column(where)
    if cond is not None:
        df = df.where(cond)
    if fields is not None:
        missing = [f for f in fields if f not in source.columns]
        if missing:
            raise ValueError(f"fields not in the source: {missing}")
        df = df.select(*fields)
    if schema is not None:
        cols = []
        for field in schema.fields:
            src = df.schema[field.name].dataType
            c = F.col(field.name)
            cols.append((c if src == field.dataType else c.cast(field.dataType)).alias(field.name))
        df = df.select(*cols)
    return df


def extract_partitioned(
    source: DataFrame,
    partition_field: str,
    num_partitions: int = 10,
    fields: list[str] | None = None,
    where=None,
    schema: T.StructType | None = None,
    kind: str | None = None,
    plan: R.RangePlan | None = None,
) -> tuple[DataFrame, R.RangePlan]:
    """The extract with a ``range_id`` column, and the range plan used.

    Bounds are taken over the filtered rows.  The labelled rows come from one
    parallel scan of the source; ranges are a column, so a writer can split by
    it and a reader can prune on it.
    """
    if not isinstance(num_partitions, int) or num_partitions < 1:
        raise ValueError("num_partitions must be a positive integer")
    base = extract(source, None, where)
    if plan is None:
        plan = R.plan_ranges(base, partition_field, num_partitions, kind)
    labelled = R.assign_ranges(base, plan)
    if fields is not None or schema is not None:
        keep = list(fields or [f.name for f in schema.fields])
        labelled = extract(labelled, keep + ["range_id"], None, _with_range_id(schema))
    return labelled, plan


def _with_range_id(schema: T.StructType | None) -> T.StructType | None:
    if schema is None:
        return None
    return T.StructType(list(schema.fields) + [T.StructField("range_id", T.IntegerType(), False)])


def union_slices(slices: list[DataFrame]) -> DataFrame:
    """Concatenate separately extracted slices, keeping duplicates.

    Columns are matched by name; a column missing from a slice is null there.  A column
    must have one type in all slices, or only types of numbers.
    """
    if not slices:
        raise ValueError("no slices to union")
    types: dict[str, T.DataType] = {}
    for field in (f for s in slices for f in s.schema.fields):
        known = types.setdefault(field.name, field.dataType)
        if known != field.dataType and not (isinstance(known, T.NumericType) and isinstance(field.dataType, T.NumericType)):
            raise ValueError(f"slices disagree on {field.name}: {known.simpleString()} and {field.dataType.simpleString()}")
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def export_parquet(df: DataFrame, path: str, partition_by: str | None = "range_id") -> DataFrame:
    """Write ``df`` under ``path`` as Parquet, one sub-folder per range, and read it back.

    Each run writes a new version folder and then advances a numbered pointer
    in ``path/_versions``; :func:`read_export` reads only the version the
    pointer names, so a re-run replaces what readers see without deleting
    anything.  The read-back uses the written schema, so column types survive.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/version={version}")
    pointers = [n for n in workspace.list_names(spark, f"{path}/_versions") if n.isdigit()]
    seq = max((int(n) for n in pointers), default=0) + 1
    workspace.write_text(spark, f"{path}/_versions/{seq:012d}", version)
    return read_export(spark, path, df.schema)


def read_export(spark, path: str, schema: T.StructType) -> DataFrame:
    """The current version of an export written by :func:`export_parquet`."""
    pointers = [n for n in workspace.list_names(spark, f"{path}/_versions") if n.isdigit()]
    if not pointers:
        return spark.createDataFrame([], schema)
    version = workspace.read_text(spark, f"{path}/_versions/{max(pointers)}").strip()
    back = spark.read.schema(schema).parquet(f"{path}/version={version}")
    return back.select(*schema.fieldNames())


class RestartableExtract:
    """A partitioned extract written range by range into ``out_dir``.

    The first run records the range plan in ``_plan.json``; later runs reuse it
    even if the source has changed since.  Ranges are written to a fresh
    attempt folder (split by ``range_id``) and then marked complete in
    ``_done/``.  A restart skips
    completed ranges and writes any other range again in full; folders of cut-off
    attempts are never read.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def _plan_path(self) -> str:
        return f"{self.out_dir}/_plan.json"

    def _done_path(self, k: int) -> str:
        return f"{self.out_dir}/_done/range_id={k}"

    def plan(self, spark, base: DataFrame, field: str, n: int) -> R.RangePlan:
        text = workspace.read_text(spark, self._plan_path())
        if text is not None:
            return R.RangePlan.from_json(json.loads(text))
        plan = R.plan_ranges(base, field, n)
        workspace.write_text(spark, self._plan_path(), json.dumps(plan.to_json(), default=str))
        return plan

    def completed(self, spark) -> dict[int, str]:
        done = {}
        for name in workspace.list_names(spark, f"{self.out_dir}/_done"):
            if name.startswith("range_id=") and not name.endswith(".tmp"):
                k = int(name.split("=", 1)[1])
                done[k] = workspace.read_text(spark, self._done_path(k))
        return done

    def run(
        self,
        source: DataFrame,
        partition_field: str,
        num_partitions: int = 10,
        fields: list[str] | None = None,
        where=None,
        schema: T.StructType | None = None,
        ranges_per_job: int = 1,
    ) -> DataFrame:
        """Write the ranges not yet complete and return the full extract.

        ``ranges_per_job`` ranges are written by one scan of
        the source (split by ``range_id``) and then marked complete together;
        the default of one range per job gives the finest restart points,
        larger values save source scans on big extracts.
        """
        spark = source.sparkSession
        base = extract(source, None, where)
        plan = self.plan(spark, base, partition_field, num_partitions)
        labelled, _ = extract_partitioned(source, partition_field, num_partitions, fields, where, schema, plan=plan)
        if ranges_per_job < 1:
            raise ValueError("ranges_per_job must be positive")
        done = self.completed(spark)
        pending = [k for k in range(plan.num_ranges) if k not in done]
        while pending:
            group, pending = pending[:ranges_per_job], pending[ranges_per_job:]
            attempt = uuid.uuid4().hex
            cond = R.range_filter(plan, group[0], include_nulls=True)
            for k in group[1:]:
                cond = cond | R.range_filter(plan, k, include_nulls=True)
            part = labelled.where(cond)
            part.write.mode("errorifexists").partitionBy("range_id").parquet(f"{self.out_dir}/data/attempt={attempt}")
            for k in group:
                workspace.write_text(spark, self._done_path(k), attempt)
                done[k] = attempt
        return self.read(spark, labelled.schema, done)

    def read(self, spark, schema: T.StructType, done: dict[int, str]) -> DataFrame:
        """Every completed range in one read; ``range_id`` comes from the folder names.

        An empty range writes no folder, so only existing folders are read.
        """
        paths = [f"{self.out_dir}/data/attempt={a}/range_id={k}" for k, a in sorted(done.items())]
        paths = [p for p in paths if workspace.path_exists(spark, p)]
        if not paths:
            return spark.createDataFrame([], schema)
        data = T.StructType([f for f in schema.fields if f.name != "range_id"])
        df = spark.read.schema(data).parquet(*paths)
        range_id = F.regexp_extract(F.col("_metadata.file_path"), r"/range_id=(\d+)/", 1).cast("int")
        return df.withColumn("range_id", range_id).select(*schema.fieldNames())


class IncrementalExtract:
    """Rows changed after a stored watermark, and the next watermark.

    Watermarks are stored as numbered marker files under ``state_dir``; a new
    one is stored only after the run's rows are written, so a stopped run is
    repeated from the last stored watermark.
    """

    def __init__(self, state_dir: str, initial: dt.datetime):
        self.state_dir = state_dir.rstrip("/")
        self.initial = initial

    def _marks(self, spark) -> list[str]:
        return [n for n in workspace.list_names(spark, f"{self.state_dir}/watermarks") if n.endswith(".json")]

    def current(self, spark) -> tuple[int, int]:
        """(sequence, watermark in epoch microseconds) of the last stored watermark."""
        marks = self._marks(spark)
        if not marks:
            return 0, _to_micros(self.initial)
        latest = max(marks, key=lambda n: int(n.split(".")[0]))
        data = json.loads(workspace.read_text(spark, f"{self.state_dir}/watermarks/{latest}"))
        return int(latest.split(".")[0]), int(data["watermark_micros"])

    def run(self, source: DataFrame, field: str, fields: list[str], apply=None) -> tuple[DataFrame, dt.datetime]:
        """The changed rows and the new watermark.

        ``apply`` takes the changed rows, writes what depends on them and returns it in
        their place; the watermark is stored only afterwards.
        """
        spark = source.sparkSession
        seq, mark = self.current(spark)
        rows = extract(source, fields, F.col(field) > F.timestamp_micros(F.lit(mark)))
        out = f"{self.state_dir}/runs/{seq + 1:08d}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(out)
        written = spark.read.schema(rows.schema).parquet(out)
        result = apply(written) if apply else written
        new_mark = written.agg(F.max(F.unix_micros(F.col(field)))).first()[0]
        new_mark = mark if new_mark is None else int(new_mark)
        payload = json.dumps({"watermark_micros": new_mark, "rows": out})
        workspace.write_text(spark, f"{self.state_dir}/watermarks/{seq + 1:08d}.json", payload)
        return result, _from_micros(new_mark)


def _to_micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _from_micros(m: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=m)

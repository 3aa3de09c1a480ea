"""Batched inserts, updates and upserts into a table, with a per-record ledger.

A load takes input records in a fixed order (``row_seq``), cuts them into
batches of ``batch_size``, validates each record and applies one verb to the
target table.  Every record gets one ledger row; rejected records never stop the
load.  The ledger is written once and the new target is derived from it, so a
re-evaluation never applies anything twice.

Rules, per input key:

=============  ============================  =====================  =====================
input key      insert                        update                 upsert
=============  ============================  =====================  =====================
null           created under a new id        fails: Id is required  created under a new id
in the target  fails: Duplicate Id           overwrites             overwrites
unknown        created                       fails: Id not found    created
repeated       first valid row wins, later   last valid row wins    last valid row wins
               ones fail as Duplicate Id
=============  ============================  =====================  =====================

Supplied columns overwrite, nulls included; columns the input does not supply
keep their values.  Check messages come first in declared order, then the key
error, joined with '; '.

Per-key facts come from one grouped aggregate, combined map-side.  Records without
a key, the normal case of an insert, and those of a key with a large share of the
input get them without meeting in one task (:mod:`recordsync.operators.skew`).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync import workspace
from recordsync.functions.text import whole_number
from recordsync.operators.sequence import with_row_seq
from recordsync.operators.skew import with_key_facts

OPERATIONS = ("insert", "update", "upsert")
DUPLICATE_ID = "Duplicate Id"
ID_REQUIRED = "Id is required"
ID_NOT_FOUND = "Id not found"

LEDGER_COLUMNS = [
    "row_seq", "batch_id", "operation", "attempt", "success", "record_id",
    "error_message", "original_record", "created_date",
]


@dataclasses.dataclass
class LoadSpec:
    """What a load does: the verb, key, batch size, checks and id generation.

    ``checks`` is a list of ``(condition, message)``; a record fails a check when
    the condition is false or null.  New ids are ``id_prefix`` followed by a tag
    of ``load_id`` and the record's ``row_seq`` in base 36, so a rerun with the
    same ``load_id`` reproduces them.
    """

    operation: str = "insert"
    key: str = "id"
    batch_size: int = 10_000
    checks: list = dataclasses.field(default_factory=list)
    attempt: int = 1
    as_of: dt.datetime | None = None
    load_id: str = "load"
    id_prefix: str = "001"
    id_length: int = 18

    def validate(self) -> None:
        if self.operation not in OPERATIONS:
            raise ValueError(f"unsupported operation {self.operation!r}; expected one of {OPERATIONS}")
        if not isinstance(self.batch_size, int) or isinstance(self.batch_size, bool) or self.batch_size < 1:
            raise ValueError(f"batch_size must be a positive integer, got {self.batch_size!r}")
        if not isinstance(self.attempt, int) or self.attempt < 1:
            raise ValueError("attempt must be a positive integer")


def _tag(load_id: str) -> str:
    digest = int(hashlib.sha256(load_id.encode("utf-8")).hexdigest(), 16)
    alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    out = ""
    for _ in range(4):
        digest, r = divmod(digest, 36)
        out += alphabet[r]
    return out


def new_id(spec: LoadSpec, row_seq: Column) -> Column:
    """Reproducible new id of a created record: prefix, load tag, zero-padded row_seq."""
    return F.concat(F.lit(new_id_stem(spec)), whole_number(row_seq, new_id_width(spec)))


def new_id_stem(spec: LoadSpec) -> str:
    """The fixed start of every id created by one attempt of a load: key prefix and tag."""
    return spec.id_prefix + _tag(spec.load_id if spec.attempt == 1 else f"{spec.load_id}#{spec.attempt}")


def new_id_width(spec: LoadSpec) -> int:
    return spec.id_length - len(new_id_stem(spec))


def sequence_input(data: DataFrame, order_by: list[str], drop: list[str] | None = None) -> DataFrame:
    """Number the input records 0.. in ``order_by`` order and drop ordering-only columns.

    The numbered input is cut from its lineage with ``checkpoint()`` (written
    to the shared checkpoint folder), so the numbering shuffle runs once and
    every later action of the load sees exactly the same rows.
    """
    seq = with_row_seq(data, order_by)
    return workspace.checkpointed(seq.drop(*(drop or [])))


def check_input(target: DataFrame, records: DataFrame, spec: LoadSpec) -> list[str]:
    """Validate arguments and columns before any work; return the supplied columns."""
    spec.validate()
    if "row_seq" not in records.columns:
        raise ValueError("input records need a row_seq column; see sequence_input")
    supplied = [c for c in records.columns if c != "row_seq"]
    extra = [c for c in supplied if c not in target.columns]
    if extra:
        raise ValueError(f"input columns the target lacks: {extra}")
    if spec.key not in target.columns:
        raise ValueError(f"target has no key column {spec.key!r}")
    return supplied


def build_ledger(target: DataFrame, records: DataFrame, spec: LoadSpec, keep_messages: bool = False) -> DataFrame:
    """One ledger row per input record (lazy; :func:`load` writes it once).

    ``keep_messages`` adds ``messages``, the array that ``error_message`` joins.
    """
    supplied = check_input(target, records, spec)
    key = spec.key
    has_key = key in supplied
    k = F.col(key) if has_key else F.lit(None).cast("string")

    check_msgs = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(msg)) for cond, msg in spec.checks]
    checked = records.withColumn("_checks", F.filter(F.array(*check_msgs), lambda m: m.isNotNull()) if check_msgs else F.array().cast("array<string>"))
    checked = checked.withColumn("_ok", F.size("_checks") == 0)

    if has_key:
        per_key = (
            checked.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(F.when(F.col("_ok"), F.col("row_seq"))).alias("_first_ok"), F.count(F.lit(1)).alias("_rows"))
        )
        target_keys = target.select(F.col(key), F.lit(True).alias("_in_target"))
        facts = per_key.join(target_keys, key, "left")
        rows = with_key_facts(checked, facts, key, "_rows", F.col("row_seq"))
    else:
        rows = checked.withColumn("_first_ok", F.lit(None).cast("bigint")).withColumn("_in_target", F.lit(None).cast("boolean"))

    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    if spec.operation == "insert":
        key_error = F.when(
            k.isNotNull() & (in_target | (F.col("_first_ok") < F.col("row_seq"))), F.lit(DUPLICATE_ID)
        )
    elif spec.operation == "update":
        key_error = F.when(k.isNull(), F.lit(ID_REQUIRED)).when(~in_target, F.lit(ID_NOT_FOUND))
    else:
        key_error = F.lit(None).cast("string")

    messages = F.concat(F.col("_checks"), F.filter(F.array(key_error), lambda m: m.isNotNull()))
    success = F.size(messages) == 0
    created = spec.operation in ("insert", "upsert")
    record_id = F.when(success, F.coalesce(k, new_id(spec, F.col("row_seq"))) if created else k)
    created_date = F.lit(spec.as_of).cast("timestamp") if spec.as_of is not None else F.current_timestamp()
    return rows.select(
        F.col("row_seq").cast("bigint").alias("row_seq"),
        (F.col("row_seq") / F.lit(spec.batch_size)).cast("bigint").alias("batch_id"),
        F.lit(spec.operation).alias("operation"),
        F.lit(spec.attempt).cast("int").alias("attempt"),
        success.alias("success"),
        record_id.alias("record_id"),
        F.when(~success, F.array_join(messages, "; ")).alias("error_message"),
        F.struct(*[F.col(c) for c in supplied]).alias("original_record"),
        created_date.alias("created_date"),
        *([messages.alias("messages")] if keep_messages else []),
    )


def apply_ledger(target: DataFrame, ledger: DataFrame, operation: str, key: str = "id") -> DataFrame:
    """The target after applying the successful rows of ``ledger``.

    For each record id the successful row with the greatest ``row_seq`` wins.
    Existing rows take its supplied columns; other ids are added with nulls in
    the columns the input did not supply.
    """
    supplied = [f.name for f in ledger.schema["original_record"].dataType.fields]
    values = [c for c in supplied if c != key]
    ok = ledger.where(F.col("success"))
    winners = (
        ok.groupBy(F.col("record_id").alias(key))
        .agg(F.max_by(F.col("original_record"), F.col("row_seq")).alias("_rec"))
        .withColumn("_matched", F.lit(True))
    )
    if operation == "insert":
        added = winners
        existing = target
    else:
        joined = target.join(winners, key, "left")
        matched = F.coalesce(F.col("_matched"), F.lit(False))
        existing = joined.select(
            *[
                (F.when(matched, F.col(f"_rec.{c}")).otherwise(F.col(c)) if c in values else F.col(c)).alias(c)
                for c in target.columns
            ]
        )
        added = winners.join(target.select(key), key, "left_anti") if operation == "upsert" else None
    if added is None:
        return existing
    dtypes = dict(target.dtypes)
    new_rows = added.select(
        *[
            (F.col(key) if c == key else F.col(f"_rec.{c}") if c in values else F.lit(None)).cast(dtypes[c]).alias(c)
            for c in target.columns
        ]
    )
    return existing.unionByName(new_rows)


def check_new_ids(target: DataFrame, ledger: DataFrame, key: str = "id", stem: str | None = None) -> None:
    """Raise if a created id collides with an existing key or another input key.

    Created ids all start with the load's ``stem``, so only keys with that
    start can collide; filtering by it first (a pushed-down ``startswith`` on
    the target scan) keeps the check from shuffling the whole target.
    """
    supplied = [f.name for f in ledger.schema["original_record"].dataType.fields]
    if key not in supplied:
        created = ledger.where(F.col("success")).select(F.col("record_id").alias(key))
        given = target.select(key).limit(0)
    else:
        given_key = F.col("original_record").getField(key)
        created = ledger.where(F.col("success") & given_key.isNull()).select(F.col("record_id").alias(key))
        given = ledger.where(given_key.isNotNull()).select(given_key.alias(key))
    existing = target.select(key).unionByName(given)
    if stem:
        existing = existing.where(F.col(key).startswith(stem))
    clash = created.join(existing, key, "left_semi").limit(1).count()
    if clash:
        raise RuntimeError("a generated id collides with an existing id; choose another load_id")


@dataclasses.dataclass
class LoadResult:
    """The written ledger and target of one load, read back."""

    ledger: DataFrame
    target: DataFrame
    out_dir: str
    spec: LoadSpec | None = None

    @property
    def successes(self) -> DataFrame:
        return self.ledger.where(F.col("success"))

    @property
    def failures(self) -> DataFrame:
        return self.ledger.where(~F.coalesce(F.col("success"), F.lit(False)))

    def summary(self) -> DataFrame:
        return load_summary(self.ledger)

    def batch_stats(self) -> DataFrame:
        return batch_stats(self.ledger)


def load_summary(ledger: DataFrame) -> DataFrame:
    """``total_records``, ``successful_records``, ``failed_records``; zeros for an empty ledger."""
    return ledger.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("success")).alias("successful_records"),
        F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("failed_records"),
    )


def batch_stats(ledger: DataFrame) -> DataFrame:
    """Size, successes and failures of each batch."""
    return ledger.groupBy("operation", "batch_id").agg(
        F.count(F.lit(1)).alias("batch_size"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("failures"),
    )


def failure_messages(ledger: DataFrame) -> DataFrame:
    """Failed records per operation and single message, with each message's share.

    A record failing for two reasons counts once under each.  ``ledger`` keeps its
    ``messages``: joined text cannot be split where a message holds the separator.
    """
    failed = ledger.where(~F.coalesce(F.col("success"), F.lit(False)))
    per_op = failed.groupBy("operation").agg(F.count(F.lit(1)).alias("_failures"))
    messages = (
        failed.select("operation", F.explode("messages").alias("message"))
        .groupBy("operation", "message")
        .agg(F.count(F.lit(1)).alias("failed_records"))
    )
    return messages.join(per_op, "operation").select(
        "operation", "message", "failed_records", (F.col("failed_records") / F.col("_failures")).alias("share")
    )


def _read_back(spark, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def load(
    target: DataFrame,
    records: DataFrame,
    spec: LoadSpec,
    out_dir: str,
) -> LoadResult:
    """Run a load: write the ledger once, then the new target derived from it."""
    ledger = build_ledger(target, records, spec)
    spark = target.sparkSession
    ledger.write.mode("errorifexists").parquet(f"{out_dir}/ledger")
    written = _read_back(spark, f"{out_dir}/ledger", ledger.schema)
    return _finish(target, written, spec, out_dir)


def _finish(target: DataFrame, ledger: DataFrame, spec: LoadSpec, out_dir: str) -> LoadResult:
    spark = target.sparkSession
    if spec.operation != "update":
        check_new_ids(target, ledger, spec.key, new_id_stem(spec))
    new_target = apply_ledger(target, ledger, spec.operation, spec.key)
    # The target is derived from the written ledger, so deriving it again (say,
    # when a finished restartable load is called once more) gives the same rows.
    path = f"{out_dir}/target/run={uuid.uuid4().hex}"
    new_target.write.mode("errorifexists").parquet(path)
    return LoadResult(ledger, _read_back(spark, path, new_target.schema), out_dir, spec)


def restartable_load(
    target: DataFrame,
    records: DataFrame,
    spec: LoadSpec,
    out_dir: str,
    batches_per_commit: int = 1,
) -> LoadResult:
    """A load whose ledger is persisted batch by batch and resumes after a stop.

    The ledger is first written as a whole, sorted by batch, so that a commit
    reads only its own part.  Each run of up to ``batches_per_commit`` batches is
    then written to a fresh attempt folder and marked committed with its first and
    last batch; a restart, also with another ``batches_per_commit``, commits just
    the batches that no marker covers.  New ids depend only on the load, attempt
    and ``row_seq``, so every run produces the same ledger.
    """
    spec.validate()
    if batches_per_commit < 1:
        raise ValueError("batches_per_commit must be positive")
    spark = target.sparkSession
    last_row = records.agg(F.max("row_seq")).first()[0]
    n_batches = 0 if last_row is None else last_row // spec.batch_size + 1
    done: dict[tuple[int, int], str] = {}
    for name in workspace.list_names(spark, f"{out_dir}/_committed"):
        if name.startswith("batches=") and not name.endswith(".tmp"):
            first, last = map(int, name.removeprefix("batches=").split("-"))
            done[first, last] = workspace.read_text(spark, f"{out_dir}/_committed/{name}")
    schema = build_ledger(target, records, spec).schema
    staged = None
    for first, last in _open_batches(sorted(done), n_batches, batches_per_commit):
        if staged is None:
            path = f"{out_dir}/staged/run={uuid.uuid4().hex}"
            ordered = build_ledger(target, records, spec).repartitionByRange("batch_id", "row_seq")
            ordered.sortWithinPartitions("batch_id", "row_seq").write.parquet(path)
            staged = _read_back(spark, path, schema)
        attempt = uuid.uuid4().hex
        part = staged.where(F.col("batch_id").between(first, last))
        part.write.mode("errorifexists").parquet(f"{out_dir}/ledger/batches={first}-{last}/attempt={attempt}")
        workspace.write_text(spark, f"{out_dir}/_committed/batches={first}-{last}", attempt)
        done[first, last] = attempt
    paths = [f"{out_dir}/ledger/batches={a}-{b}/attempt={run}" for (a, b), run in sorted(done.items())]
    written = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return _finish(target, written, spec, out_dir)


def _open_batches(done: list[tuple[int, int]], n_batches: int, size: int) -> list[tuple[int, int]]:
    """The batches outside the ``done`` intervals, in runs of at most ``size``."""
    runs, start = [], 0
    for first, last in [*done, (n_batches, n_batches)]:
        runs += [(a, min(a + size, first) - 1) for a in range(start, first, size)]
        start = last + 1
    return runs


def load_data(
    target: DataFrame,
    data,
    spec: LoadSpec,
    out_dir: str,
    order_by: list[str] | None = None,
    schema=None,
) -> LoadResult:
    """Load a DataFrame or a list of field-to-value dicts into ``target``.

    Arguments are validated before any work.  Records are numbered in
    ``order_by`` order (default: the key, then the other columns); a list
    enters through ``createDataFrame`` with ``schema`` (default: the target's
    columns the records name), so nothing is inferred from values.
    """
    spec.validate()
    spark = target.sparkSession
    if isinstance(data, list):
        names = sorted({k for row in data for k in row})
        extra = [n for n in names if n not in target.columns]
        if extra:
            raise ValueError(f"input columns the target lacks: {extra}")
        if schema is None:
            schema = T.StructType([f for f in target.schema.fields if f.name in names])
        data = spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in data], schema)
    order = order_by or ([spec.key] if spec.key in data.columns else data.columns[:1])
    records = sequence_input(data, order)
    return load(target, records, spec, out_dir)


def retry(
    previous: LoadResult,
    spec: LoadSpec | None,
    out_dir: str,
    repair=None,
) -> LoadResult:
    """Load the failed records of ``previous`` once more against its target.

    With ``spec`` None the retry repeats the original load's verb, key, checks
    and batch size as the next attempt.

    Records keep their original values unless ``repair`` (a function from
    DataFrame to DataFrame over the record columns) changes them.  The retry
    ledger reports only the retried records, numbered from 0 in their original
    order, with ``original_row_seq`` kept.
    """
    if spec is None:
        if previous.spec is None:
            raise ValueError("the previous load carries no spec; pass one")
        spec = dataclasses.replace(previous.spec, attempt=previous.spec.attempt + 1)
    failed = previous.failures.select(F.col("row_seq").alias("original_row_seq"), "original_record.*")
    if repair is not None:
        failed = repair(failed)
    seq = workspace.checkpointed(with_row_seq(failed, ["original_row_seq"]))
    keep = seq.drop("original_row_seq")
    ledger = build_ledger(previous.target, keep, spec)
    origin = seq.select("row_seq", "original_row_seq")
    ledger = ledger.join(origin, "row_seq").select("row_seq", "original_row_seq", *LEDGER_COLUMNS[1:])
    spark = previous.target.sparkSession
    ledger.write.mode("errorifexists").parquet(f"{out_dir}/ledger")
    written = _read_back(spark, f"{out_dir}/ledger", ledger.schema)
    return _finish(previous.target, written, spec, out_dir)

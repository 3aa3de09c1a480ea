"""Result ledgers of bulk load jobs from their recorded requests and responses.

A bulk job sends records in batches; the service answers each batch with one
outcome per record, the i-th outcome for the i-th record.  Responses can be
missing, repeated or miscounted.  The ledger pairs every record sent with its
outcome:

* no response for its batch: failed, 'No response';
* a response whose outcome count differs from the records sent: every record of
  that batch fails, 'Outcome count mismatch';
* otherwise the outcome at the record's position decides; a null ``success``
  is a failure.

Outcomes are paired by an equi-join on ``(job_id, batch_no, position)`` after
``posexplode``, so no record ever carries its batch's whole response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsync.functions.messages import join_error_messages

NO_RESPONSE = "No response"
COUNT_MISMATCH = "Outcome count mismatch"
TRANSIENT_CODES = ("ROW_LOCKED", "REQUEST_TIMEOUT")
BATCH_KEY = ["job_id", "batch_no"]


def distinct_responses(outcomes: DataFrame) -> DataFrame:
    """One response per batch; recorded repeats are identical, so any copy will do."""
    return outcomes.dropDuplicates(BATCH_KEY)


def batch_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per batch sent: records sent, whether answered, outcome count, mismatch flag."""
    sent = requests.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("batch_size"))
    answered = responses.select(
        *BATCH_KEY,
        F.size("outcomes").cast("int").alias("outcome_count"),
        F.col("received_at"),
        F.lit(True).alias("answered"),
    )
    joined = sent.join(answered, BATCH_KEY, "left")
    return joined.select(
        *BATCH_KEY,
        "batch_size",
        F.coalesce(F.col("answered"), F.lit(False)).alias("answered"),
        "outcome_count",
        "received_at",
        (F.col("answered").isNotNull() & (F.col("outcome_count") != F.col("batch_size"))).alias("mismatched"),
    )


def outcome_rows(responses: DataFrame) -> DataFrame:
    """One row per outcome with its 0-based position in the response."""
    return responses.select(*BATCH_KEY, F.posexplode("outcomes").alias("seq", "outcome")).withColumn(
        "seq", F.col("seq").cast("int")
    )


def build_ledger(requests: DataFrame, outcomes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One ledger row per request.  ``keep`` adds request columns (e.g. object_name)."""
    responses = distinct_responses(outcomes)
    status = batch_status(requests, responses)
    paired = requests.join(status, BATCH_KEY, "left").join(outcome_rows(responses), BATCH_KEY + ["seq"], "left")
    o = F.col("outcome")
    answered = F.col("answered")
    mismatched = F.col("mismatched")
    usable = answered & ~mismatched
    success = F.when(usable, F.coalesce(o["success"], F.lit(False))).otherwise(F.lit(False))
    codes = F.coalesce(F.transform(o["errors"], lambda e: e["status_code"]), F.array().cast("array<string>"))
    error_message = (
        F.when(~answered, F.lit(NO_RESPONSE))
        .when(mismatched, F.lit(COUNT_MISMATCH))
        .when(~success, join_error_messages(o["errors"]))
    )
    cols = [
        "request_id", "job_id", "batch_no", "seq", "operation", "attempt",
    ]
    return paired.select(
        *cols,
        success.alias("success"),
        F.when(success, o["id"]).alias("record_id"),
        error_message.alias("error_message"),
        F.when(usable, codes).otherwise(F.array().cast("array<string>")).alias("status_codes"),
        F.col("payload").alias("original_record"),
        F.when(answered, F.col("received_at")).alias("created_date"),
        *(keep or []),
    )


def batch_stats(ledger: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Size, successes, failures, and whether the response was present, per batch.

    ``ledger`` keeps the batch flags; ``keep`` adds ledger columns that a batch shares.
    """
    return ledger.groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).alias("batch_size"),
        F.count_if("success").alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
        *[F.any_value(c).alias(c) for c in ("answered", "outcome_count", *(keep or []))],
    )


def job_summary(ledger: DataFrame) -> DataFrame:
    """Records sent, succeeded and failed per job, and batches unanswered or miscounted."""
    shared = ["object_name", "operation", "attempt"]
    return batch_stats(ledger, keep=[*shared, "mismatched"]).groupBy("job_id").agg(
        *[F.any_value(c).alias(c) for c in shared],
        F.sum("batch_size").alias("total_records"),
        F.sum("successes").alias("successful_records"),
        F.sum("failures").alias("failed_records"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if(~F.col("answered")).alias("unanswered_batches"),
        F.count_if("mismatched").alias("mismatched_batches"),
    )


def failure_reasons(ledger: DataFrame) -> DataFrame:
    """Failed records per object and status code, with each code's share of the object's failures.

    A failed record counts once per distinct code it carries, and once under a
    null code when it carries none.
    """
    failed = ledger.where(~F.col("success"))
    codes = F.when(F.size("status_codes") > 0, F.array_distinct("status_codes")).otherwise(F.array(F.lit(None).cast("string")))
    per_object = failed.groupBy("object_name").agg(F.count(F.lit(1)).alias("_object_failures"))
    counts = (
        failed.select("object_name", F.explode(codes).alias("status_code"))
        .groupBy("object_name", "status_code")
        .agg(F.count(F.lit(1)).alias("failed_records"))
    )
    return counts.join(per_object, "object_name").select(
        "object_name", "status_code", "failed_records",
        (F.col("failed_records") / F.col("_object_failures")).alias("share"),
    )


def retry_set(ledger: DataFrame) -> DataFrame:
    """Failed records worth resending, with the reason: no_response, count_mismatch or transient.

    ``ledger`` keeps the batch flags ``answered`` and ``mismatched``: the service's
    own messages may read like ours.
    """
    transient = (F.size("status_codes") > 0) & F.forall(
        "status_codes", lambda c: F.coalesce(c.isin(*TRANSIENT_CODES), F.lit(False))
    )
    reason = (
        F.when(~F.col("answered"), F.lit("no_response"))
        .when(F.col("mismatched"), F.lit("count_mismatch"))
        .when(transient, F.lit("transient"))
    )
    failed = ledger.where(~F.col("success")).withColumn("reason", reason)
    return failed.where(F.col("reason").isNotNull()).select(
        "request_id", "job_id", "object_name", "operation", F.col("original_record").alias("payload"), "reason"
    )


def retry_batches(requests: DataFrame, picked: DataFrame) -> DataFrame:
    """The requests of a retry set, ready to be sent again.

    Those of one batch form one retry batch in their order, with new positions from
    0 and the next attempt number.  A batch is bounded by the service's batch size.
    """
    again = requests.join(picked.select("request_id"), "request_id", "left_semi")
    place = F.row_number().over(Window.partitionBy(*BATCH_KEY).orderBy("seq")) - 1
    return again.withColumns({"seq": place.cast("int"), "attempt": F.col("attempt") + 1})


def merge_retries(ledger: DataFrame, retried: DataFrame) -> DataFrame:
    """``ledger`` with the latest result of each record that ``retried`` holds."""
    results = ["attempt", "success", "record_id", "error_message", "status_codes", "created_date"]
    latest = retried.select("request_id", F.struct(*results).alias("_retry"))
    joined = ledger.join(latest, "request_id", "left")
    resent = F.col("_retry").isNotNull()
    return joined.select(
        *[F.when(resent, F.col("_retry")[c]).otherwise(F.col(c)).alias(c) if c in results else F.col(c) for c in ledger.columns]
    )


def final_status(ledger: DataFrame) -> DataFrame:
    """Each distinct record sent (object and payload) with its sends and latest result.

    Retry jobs resend a record's payload unchanged, so all sends of one record
    share ``(object_name, payload)``; the latest send is the one with the
    greatest ``(sent_at, request_id)``.  ``recovered`` marks records whose first
    send failed and whose latest send succeeded.
    """
    latest = F.struct("sent_at", "request_id")
    grouped = ledger.groupBy("object_name", F.col("original_record").alias("payload")).agg(
        F.count(F.lit(1)).alias("sends"),
        F.min_by(F.struct("request_id", "success"), latest).alias("first"),
        F.max_by(F.struct("request_id", "attempt", "success", "error_message"), latest).alias("last"),
    )
    return grouped.select(
        "object_name",
        "payload",
        "sends",
        F.col("first.request_id").alias("first_request_id"),
        F.col("last.request_id").alias("final_request_id"),
        F.col("last.attempt").alias("final_attempt"),
        F.col("last.success").alias("final_success"),
        F.col("last.error_message").alias("final_error_message"),
        (~F.col("first.success") & F.col("last.success")).alias("recovered"),
    )

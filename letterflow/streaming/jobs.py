"""Streaming jobs over request and claim files landing in a folder.

Sources are file streams with a declared schema, read in arrival order (one
file per micro-batch by default).  What a stream is joined with is prepared
once before it starts: the request stream joins one table of letter rows
bucketed by claim number, the claim stream joins the vehicles and a stored
coverage pivot, so no micro-batch re-derives them.  The claim, counting and
de-duplication streams write through an exactly-once update sink.  Progress
lives in the checkpoint folder; restarting from it neither loses nor repeats
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from letterflow.functions.wording import DEFAULT_DENIAL_REASON
from letterflow.operators.joins import left_join_spread_nulls
from letterflow.plans.datasets import (ACK_COLUMNS, claim_vehicle_rows, coverage_pivot, letter_base,
                                       restrict_to_claims, with_denial_wording)
from letterflow.plans.letters import LOOKUP_COLUMNS, lookup_from_base
from letterflow.sources.tables import CLAIMS, LETTER_REQUESTS
from letterflow.streaming.sinks import UpdateSink

def file_stream(spark: SparkSession, source_dir: str, schema, glob: str | None = None,
                files_per_trigger: int = 1) -> DataFrame:
    """A Parquet file stream with a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start_append(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool,
                  trigger_interval: str | None) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append") \
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=trigger_interval or "1 minute")
    return w.start()


def prepare_letter_base(spark: SparkSession, claims: DataFrame, vehicles: DataFrame,
                        coverage_lines: DataFrame, table: str, path: str, buckets: int = 64,
                        reason: str = DEFAULT_DENIAL_REASON) -> None:
    """Write the letter rows of all claims (both letter types' columns) once,
    as table ``table`` stored at ``path`` and bucketed by claim number.

    Each micro-batch of requests is then shuffled into the same buckets and
    joined bucket by bucket; the prepared rows are never shuffled again."""
    base = with_denial_wording(letter_base(claims, vehicles, coverage_lines), reason)
    (base.write.format("parquet").bucketBy(buckets, "ClaimNumber").sortBy("ClaimNumber")
        .option("path", path).mode("errorifexists").saveAsTable(table))


def answer_requests(spark: SparkSession, requests: DataFrame, base_table: str, work_dir: str,
                    available_now: bool = True,
                    trigger_interval: str | None = None) -> StreamingQuery:
    """Answer a stream of letter requests with their letter rows.

    Each micro-batch joins its requests with the prepared letter rows of
    ``base_table`` on claim number.  Output rows go to ``<work_dir>/answers``
    (exactly-once file sink), progress to ``<work_dir>/checkpoint``; starting
    again with the same folders resumes where the last run stopped."""
    answers = lookup_from_base(requests, spark.table(base_table))
    q = _start_append(answers, f"{work_dir}/answers", f"{work_dir}/checkpoint",
                      available_now, trigger_interval)
    if available_now:
        _run(q)
    return q


def read_answers(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/answers").select(*LOOKUP_COLUMNS)


def prepare_coverage(coverage_lines: DataFrame, path: str) -> None:
    """Pivot the coverage amounts once for the claim stream to join against."""
    coverage_pivot(coverage_lines).write.mode("errorifexists").parquet(path)


ACK_SCHEMA = ("ClaimNumber string, PolicyNumber string, InsuredName string, LossDate date, Vehicle string, "
              "BI_PerPerson bigint, BI_PerAccident bigint, PD_Limit bigint, COMP_Ded bigint, COLL_Ded bigint")


def acknowledge_claims(spark: SparkSession, claims: DataFrame, vehicles: DataFrame,
                       coverage_path: str, work_dir: str, available_now: bool = True,
                       trigger_interval: str | None = None) -> StreamingQuery:
    """Emit acknowledgment rows for each arriving claim.

    Each micro-batch joins the new claims to the vehicles and to the coverage
    amounts prepared at ``coverage_path``.  Both are cut down to the batch's own
    claims while they are scanned, so what a batch shuffles and sorts goes with
    the claims in it.  Output is appended to ``<work_dir>/acknowledgments`` once
    per batch, progress goes to ``<work_dir>/checkpoint``."""
    coverage = spark.read.parquet(coverage_path)
    sink = UpdateSink(spark, f"{work_dir}/acknowledgments", ACK_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        own_vehicles, own_coverage = restrict_to_claims(batch, vehicles, coverage)
        rows = left_join_spread_nulls(claim_vehicle_rows(batch, own_vehicles), own_coverage, ["PolicyNumber", "VIN"],
                                      spread_by=["ClaimID", "VIN", "Vehicle"])
        sink.write_batch(rows.select(*ACK_COLUMNS), batch_id)

    w = claims.writeStream.foreachBatch(write) \
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=trigger_interval or "1 minute")
    q = w.start()
    if available_now:
        _run(q)
    return q


def read_acknowledgments(spark: SparkSession, work_dir: str) -> DataFrame:
    return UpdateSink(spark, f"{work_dir}/acknowledgments", ACK_SCHEMA).updates().select(*ACK_COLUMNS)


DAILY_SCHEMA = "Day date, LetterType string, Requests bigint"


def count_requests_daily(spark: SparkSession, requests: DataFrame, work_dir: str,
                         available_now: bool = True,
                         trigger_interval: str | None = None) -> StreamingQuery:
    """Running count of requests per day and letter type.

    Each micro-batch is counted per (day, letter type) with a partial
    aggregation and its counts are committed to ``<work_dir>/counts`` once per
    batch; the running count is the sum over the committed batches.  No
    request is ever dropped however late it arrives, and the stored counts hold
    one row per day and type per batch, not one per request.  ``Day`` is the
    calendar date of the stored request time."""
    sink = UpdateSink(spark, f"{work_dir}/counts", DAILY_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.to_date("RequestedAt").alias("Day"), "LetterType") \
            .agg(F.count(F.lit(1)).alias("Requests"))
        sink.write_batch(counts, batch_id)

    w = requests.writeStream.foreachBatch(write) \
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=trigger_interval or "1 minute")
    q = w.start()
    if available_now:
        _run(q)
    return q


def compact_daily_counts(spark: SparkSession, work_dir: str) -> int | None:
    """Fold the committed per-batch counts into one snapshot of totals."""
    sink = UpdateSink(spark, f"{work_dir}/counts", DAILY_SCHEMA)
    return sink.compact(lambda u: u.groupBy("Day", "LetterType")
                        .agg(F.sum("Requests").cast("long").alias("Requests")))


def read_daily_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Requests per day and letter type over everything processed so far."""
    sink = UpdateSink(spark, f"{work_dir}/counts", DAILY_SCHEMA)
    return sink.updates().groupBy("Day", "LetterType") \
        .agg(F.sum("Requests").cast("long").alias("Requests"))


DEDUP_SCHEMA = "ClaimNumber string, LetterType string, first struct<RequestedAt: timestamp_ntz, RequestID: bigint>"


def first_requests(spark: SparkSession, requests: DataFrame, work_dir: str,
                   available_now: bool = True,
                   trigger_interval: str | None = None) -> StreamingQuery:
    """Keep the earliest request per (claim number, letter type).

    A streaming aggregation holds one row of state per key - the least
    (RequestedAt, RequestID) seen - and emits it whenever it changes, so a
    late request with an earlier time replaces the kept one.  For very many
    keys use the RocksDB state store provider."""
    r = requests.where(F.col("ClaimNumber").isNotNull() & F.col("LetterType").isNotNull())
    g = r.groupBy("ClaimNumber", "LetterType").agg(
        F.min(F.struct("RequestedAt", "RequestID")).alias("first"))
    sink = UpdateSink(spark, f"{work_dir}/first", DEDUP_SCHEMA)
    w = g.writeStream.outputMode("update").foreachBatch(sink.write_batch) \
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=trigger_interval or "1 minute")
    q = w.start()
    if available_now:
        _run(q)
    return q


def compact_first_requests(spark: SparkSession, work_dir: str) -> int | None:
    """Fold the committed updates into one snapshot of the earliest requests."""
    sink = UpdateSink(spark, f"{work_dir}/first", DEDUP_SCHEMA)
    return sink.compact(lambda u: u.groupBy("ClaimNumber", "LetterType")
                        .agg(F.min("first").alias("first")))


def read_first_requests(spark: SparkSession, work_dir: str) -> DataFrame:
    sink = UpdateSink(spark, f"{work_dir}/first", DEDUP_SCHEMA)
    # The least value over every emitted update is the final state.
    g = sink.updates().groupBy("ClaimNumber", "LetterType").agg(F.min("first").alias("first"))
    return g.select("ClaimNumber", "LetterType", F.col("first.RequestID").alias("RequestID"),
                    F.col("first.RequestedAt").alias("RequestedAt"))


def request_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                   files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, source_dir, LETTER_REQUESTS, glob, files_per_trigger)


def claim_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                 files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, source_dir, CLAIMS, glob, files_per_trigger)

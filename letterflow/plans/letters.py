"""Letter requests: lookup, rendering, export and the nightly letter run.

The lookup is driven by the requests: each request is joined to its claim by
claim number, the claim to its vehicles, and each claim vehicle to its
coverage group.  Only requested claims flow through the joins, and the
acknowledgment and denial columns come from the same rows, so one pass serves
both letter types.  Requests that cannot match (unknown letter type, NULL claim
number) skip the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

from letterflow.functions.wording import DEFAULT_DENIAL_REASON
from letterflow.operators import template as tpl
from letterflow.operators.commits import CommitLog
from letterflow.operators.joins import left_join_spread_nulls
from letterflow.operators.likely import keep_likely
from letterflow.plans.datasets import (AMOUNTS, attach_coverage, claim_vehicle_rows,
                                       coverage_groups, restrict_to_claims,
                                       with_denial_wording)

ACKNOWLEDGMENT, DENIAL, RESERVATION = "acknowledgment", "denial", "reservation_of_rights"
LETTER_TYPES = (ACKNOWLEDGMENT, DENIAL)

LOOKUP_COLUMNS = ["RequestID", "ClaimNumber", "LetterType", "Status", "PolicyNumber",
                  "InsuredName", "LossDate", "Vehicle", *AMOUNTS,
                  "CoverageDescription", "DenialReason"]
RENDER_COLUMNS = ["RequestID", "ClaimNumber", "LetterType", "Vehicle", "LetterText"]
RENDER_SCHEMA = ("RequestID bigint, ClaimNumber string, LetterType string, "
                 "Vehicle string, LetterText string")

MANIFEST_SCHEMA = ("File string, RequestID bigint, ClaimNumber string, LetterType string, "
                   "Rows bigint, Letters bigint")


def _known_type() -> F.Column:
    return F.coalesce(F.col("LetterType").isin(*LETTER_TYPES), F.lit(False))


def _status() -> F.Column:
    return (F.when(~_known_type(), F.lit("unknown_type"))
             .when(F.col("ClaimID").isNull(), F.lit("unknown_claim"))
             .otherwise(F.lit("ok")))


def _requests_to_claims(requests: DataFrame, claims: DataFrame) -> DataFrame:
    req = requests.select("RequestID", "ClaimNumber", "LetterType")
    c = claims.select("ClaimID", "ClaimNumber", "PolicyNumber", "InsuredName", "LossDate")
    return left_join_spread_nulls(req, c, ["ClaimNumber"], spread_by=["RequestID"],
                                  unmatchable=~_known_type())


def requested_rows(requests: DataFrame, claims: DataFrame,
                   vehicles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Claim-vehicle rows of every request that has a claim, and the other requests.

    Requests meet the claims' columns in one join; the ones left over are found
    against the claim numbers alone.  Both carry ``Status``."""
    req = requests.select("RequestID", "ClaimNumber", "LetterType")
    matchable = _known_type() & F.col("ClaimNumber").isNotNull()
    found = req.where(matchable).join(
        claims.select("ClaimID", "ClaimNumber", "PolicyNumber", "InsuredName", "LossDate"), "ClaimNumber")
    unknown = req.where(matchable).join(claims.select("ClaimNumber"), "ClaimNumber", "left_anti")
    status = F.when(_known_type(), "unknown_claim").otherwise("unknown_type")
    return (claim_vehicle_rows(found, vehicles).withColumn("Status", F.lit("ok")),
            req.where(~matchable).unionByName(unknown).withColumn("Status", status))


def request_status(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Each request with its lookup status, without building letter rows."""
    return _requests_to_claims(requests, claims).select(
        "RequestID", "ClaimNumber", "LetterType", _status().alias("Status"))


def lookup(requests: DataFrame, claims: DataFrame, vehicles: DataFrame,
           coverage_lines: DataFrame, reason: str = DEFAULT_DENIAL_REASON,
           restrict_coverage: bool = False) -> DataFrame:
    """For each request the letter rows of its claim and letter type.

    One row per request and matched claim-vehicle row, Status ``ok``; a request
    matching nothing gives one row with Status ``unknown_type`` or
    ``unknown_claim`` and NULL letter columns.

    ``restrict_coverage=True`` first cuts vehicles and coverage lines down to the
    requested claims, so only their policy vehicles are pivoted: worth it when
    the requests touch a small part of the claims (a day's requests), not when
    they cover much of it."""
    if restrict_coverage:
        numbers = requests.select("ClaimNumber").where(F.col("ClaimNumber").isNotNull())
        claims = keep_likely(claims, numbers, ["ClaimNumber"])
        vehicles, coverage_lines = restrict_to_claims(claims, vehicles, coverage_lines)
    rows, others = requested_rows(requests, claims, vehicles)
    rows = attach_coverage(rows, coverage_groups(coverage_lines),
                           spread_by=["RequestID", "VIN", "Vehicle"])
    return _letter_columns(with_denial_wording(rows, reason).unionByName(others, allowMissingColumns=True))


def status_counts(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Requests per letter type (as stored) and lookup status."""
    return request_status(requests, claims).groupBy("LetterType", "Status") \
        .agg(F.count(F.lit(1)).alias("Requests"))


def render(lookup_rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Fill each ``ok`` row's letter template; no template gives NULL text.

    Templates are tokenised once on the template table; the join to it is
    planned as a broadcast when its size is under the broadcast threshold."""
    ok = lookup_rows.where(F.col("Status") == F.lit("ok"))
    t = templates.select("LetterType", tpl.tokenize(F.col("Template")).alias("__tokens"))
    j = ok.join(t, "LetterType", "left")
    text = tpl.fill(F.col("__tokens"), LOOKUP_COLUMNS)
    return j.select("RequestID", "ClaimNumber", "LetterType", "Vehicle",
                    text.alias("LetterText"))


RESERVATION_COLUMNS = ["RequestID", "ClaimNumber", "LetterType", "Status", "PolicyNumber", "InsuredName",
                       "LossDate", "AdjusterName", "AdjusterContact"]


def current_adjusters(claim_adjusters: DataFrame) -> DataFrame:
    """The adjuster assigned last to each claim number; of several in the same hour the one with
    the greatest name, then contact, a missing one being the least."""
    last = F.max(F.struct("AssignedAt", "AdjusterName", "AdjusterContact"))
    return claim_adjusters.groupBy("ClaimNumber").agg(last.alias("last")).select(
        "ClaimNumber", "last.AdjusterName", "last.AdjusterContact")


def reservation_letters(requests: DataFrame, claims: DataFrame, claim_adjusters: DataFrame,
                        templates: DataFrame) -> DataFrame:
    """One letter per reservation-of-rights request, from its claim and the claim's adjuster.

    A request for an unknown claim is kept with Status ``unknown_claim`` and no letter; without
    a template the text is NULL."""
    asked = requests.where(F.col("LetterType") == F.lit(RESERVATION)).select("RequestID", "ClaimNumber", "LetterType")
    known = claims.select("ClaimNumber", "PolicyNumber", "InsuredName", "LossDate") \
        .join(current_adjusters(claim_adjusters), "ClaimNumber", "left").withColumn("__known", F.lit(True))
    rows = left_join_spread_nulls(asked, known, ["ClaimNumber"], spread_by=["RequestID"])
    rows = rows.withColumn("Status", F.when(F.col("__known"), "ok").otherwise("unknown_claim"))
    t = templates.select("LetterType", tpl.tokenize(F.col("Template")).alias("__tokens"))
    text = F.when(F.col("__known"), tpl.fill(F.col("__tokens"), RESERVATION_COLUMNS))
    return rows.join(t, "LetterType", "left").select(*RESERVATION_COLUMNS, text.alias("LetterText"))


def template_placeholders(templates: DataFrame,
                          known: tuple[str, ...] = tuple(LOOKUP_COLUMNS)) -> DataFrame:
    """Every placeholder of each template, its number of uses and whether the
    letter rows can fill it."""
    ph = templates.select("LetterType",
                          F.explode(tpl.placeholders(F.col("Template"))).alias("Placeholder"))
    return (ph.groupBy("LetterType", "Placeholder").agg(F.count(F.lit(1)).alias("Uses"))
              .withColumn("Known", F.col("Placeholder").isin(*known)))


def latest_requests(requests: DataFrame) -> DataFrame:
    """The latest request per (claim number, letter type), with the group size."""
    r = requests.where(F.col("ClaimNumber").isNotNull() & F.col("LetterType").isNotNull())
    g = r.groupBy("ClaimNumber", "LetterType").agg(
        F.max(F.struct("RequestedAt", "RequestID")).alias("last"),
        F.count(F.lit(1)).alias("Requests"))
    return g.select("ClaimNumber", "LetterType", F.col("last.RequestID").alias("RequestID"),
                    F.col("last.RequestedAt").alias("RequestedAt"), "Requests")


class LetterExport:
    """Letters exported as JSON-lines files, one folder per letter type.

    Every export goes to a new folder under ``root`` and becomes current only
    when the commit log names it, after all its files are written.  A failed
    export is never visible; a repeated export replaces the current one."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "json", schema: str = RENDER_SCHEMA):
        self.spark = spark
        self.schema = T.StructType.fromDDL(schema)
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.log = CommitLog(spark, f"{self.root}/_commits", "folder string, rows bigint")

    def write(self, rendered: DataFrame, folder_name: str, manifest: bool = False) -> str:
        """Export to a new folder and make it current; returns the folder.

        With ``manifest`` all rows of a request go into one file, and a table beside the files
        says which requests each one holds.  Files and manifest become current together."""
        folder, rows = f"{self.root}/{folder_name}", rendered.select(*self.schema.names)
        if manifest:
            rows = rows.repartition("RequestID")
        obs = Observation("letter_export")
        (rows.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("errorifexists").partitionBy("LetterType").option("maxRecordsPerFile", 0)
            .format(self.fmt).save(folder))
        if manifest:
            # Readers of the letters skip names that start with an underscore.
            self._file_contents(folder).write.mode("errorifexists").parquet(f"{folder}/_manifest")
        self.log.append(folder=folder, rows=int(obs.get["rows"]))
        return folder

    def _file_contents(self, folder: str) -> DataFrame:
        file = F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1)
        letters = self.spark.read.schema(RENDER_SCHEMA).format(self.fmt).load(folder)
        return letters.groupBy(file.alias("File"), "RequestID", "ClaimNumber", "LetterType").agg(
            F.count(F.lit(1)).alias("Rows"), F.count("LetterText").alias("Letters"))

    def manifest(self, folder: str | None = None) -> DataFrame:
        """One row per file and request of an export written with a manifest, the current one by
        default: the file's path within the export, its rows and those with a text."""
        if folder is None:
            last = self.log.latest()
            if last is None:
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            folder = last["folder"]
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/_manifest")

    def current(self) -> DataFrame:
        """The letters of the latest committed export."""
        last = self.log.latest()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.read(last["folder"])

    def read(self, folder: str) -> DataFrame:
        """The letters of one export."""
        return (self.spark.read.schema(self.schema).format(self.fmt).load(folder)
                .select(*self.schema.names))


BATCH_SCHEMA = "RequestID bigint, ClaimNumber string, LetterType string, Status string, Letters bigint"


def letter_batch(spark: SparkSession, requests: DataFrame, claims: DataFrame,
                 vehicles: DataFrame, coverage_lines: DataFrame, templates: DataFrame,
                 out_root: str, run_id: str) -> DataFrame:
    """Nightly run: look up, render and export all requests, then report per
    request how many letters it produced, or why none.

    Writes the export under ``<out_root>/letters``, the per-request report under
    ``<out_root>/report-<run_id>`` and requests without letters, with their
    status, under ``<out_root>/rejects-<run_id>``.  Returns the report."""
    export = LetterExport(spark, f"{out_root}/letters")
    folder = export.write(render(lookup(requests, claims, vehicles, coverage_lines), templates),
                          f"export-{run_id}")
    produced = export.read(folder).groupBy("RequestID") \
        .agg(F.count("LetterText").alias("__letters"))
    report = request_status(requests, claims).join(produced, "RequestID", "left")
    n = F.coalesce(F.col("__letters"), F.lit(0)).cast("long")
    status = F.when((F.col("Status") == F.lit("ok")) & (n == 0), F.lit("no_template")) \
        .otherwise(F.col("Status"))
    report = report.select("RequestID", "ClaimNumber", "LetterType",
                           status.alias("Status"), n.alias("Letters"))
    report_path = f"{out_root}/report-{run_id}"
    report.write.mode("errorifexists").parquet(report_path)
    written = spark.read.schema(BATCH_SCHEMA).parquet(report_path)
    written.where(F.col("Letters") == 0).write.mode("errorifexists") \
        .parquet(f"{out_root}/rejects-{run_id}")
    return written


def lookup_from_base(requests: DataFrame, base: DataFrame) -> DataFrame:
    """The lookup against prepared letter rows of all claims (``letter_base``
    with denial wording), one join on claim number.  Used by the streaming
    form, where the prepared rows are reused by every micro-batch.

    Requests that cannot match (no claim number, or a letter type other than
    the two datasets) skip the join; the others join on the plain claim
    number, so a base bucketed by claim number is not shuffled."""
    req = requests.select("RequestID", "ClaimNumber", "LetterType")
    matchable = F.coalesce(_known_type() & F.col("ClaimNumber").isNotNull(), F.lit(False))
    joined = req.where(matchable).join(base.withColumn("__claim_found", F.lit(True)),
                                       "ClaimNumber", "left")
    rows = joined.unionByName(req.where(~matchable), allowMissingColumns=True)
    status = (F.when(~_known_type(), F.lit("unknown_type"))
               .when(F.col("__claim_found").isNull(), F.lit("unknown_claim"))
               .otherwise(F.lit("ok")))
    return _letter_columns(rows.withColumn("Status", status))


def letter_columns(given: dict[str, Column] | None = None) -> dict[str, Column]:
    """What a letter of the row's type and status prints for each lookup column, taken from the
    column of that name or from ``given``."""
    ok = F.col("Status") == F.lit("ok")
    printed_in = {**dict.fromkeys(AMOUNTS, ACKNOWLEDGMENT), "CoverageDescription": DENIAL, "DenialReason": DENIAL}
    out = {}
    for name in LOOKUP_COLUMNS:
        value = (given or {}).get(name, F.col(name))
        if name in printed_in:
            value = F.when(ok & (F.col("LetterType") == F.lit(printed_in[name])), value)
        elif name not in ("RequestID", "ClaimNumber", "LetterType", "Status"):
            value = F.when(ok, value)
        out[name] = value
    return out


def _letter_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*[value.alias(name) for name, value in letter_columns().items()])

"""Batch jobs over a folder of extracts.

Every function here takes ``(spark, tables_dir)``, reads the extracts it needs
from ``tables_dir`` (``claims.parquet``, ``vehicles.parquet``, ...) with their
declared schemas and returns the job's result as a lazy DataFrame.  Jobs that
write (refreshes, exports, incremental runs) put their files in a fresh folder
under ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterflow.functions.wording import DEFAULT_DENIAL_REASON
from letterflow.operators.rules import write_split
from letterflow.plans import claim_files as files
from letterflow.plans import datasets, documents, letters, loss_coverage, reports, sync, validation
from letterflow.session import new_work_dir
from letterflow.sources.tables import Tables, read_table


def coverage_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage lines pivoted to one row of amounts per policy vehicle."""
    return datasets.coverage_pivot(Tables(spark, tables_dir).coverage_lines)


def coverage_state_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage pivot with the policy vehicle's governing state."""
    return datasets.coverage_state_pivot(Tables(spark, tables_dir).coverage_lines)


def coverage_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-specific coverage sentence per policy vehicle."""
    return datasets.coverage_wording(Tables(spark, tables_dir).coverage_lines)


def claim_vehicle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims joined to their vehicles with the printed vehicle label."""
    t = Tables(spark, tables_dir)
    return datasets.claim_vehicle_rows(t.claims, t.vehicles).select(
        "ClaimID", "ClaimNumber", "PolicyNumber", "VIN", "Vehicle")


def claim_coverage_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim-vehicle rows with the matching policy vehicle's amounts."""
    t = Tables(spark, tables_dir)
    return datasets.claim_coverage_base(t.claims, t.vehicles, t.coverage_lines)


def acknowledgment_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledgment-letter rows."""
    t = Tables(spark, tables_dir)
    return datasets.acknowledgment_dataset(t.claims, t.vehicles, t.coverage_lines)


def acknowledgment_dataset_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledgment-letter rows, keys and codes compared case-insensitively
    and ignoring trailing spaces."""
    t = Tables(spark, tables_dir)
    return datasets.acknowledgment_dataset(t.claims, t.vehicles, t.coverage_lines,
                                           lenient=True)


def denial_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denial-letter rows with the default reason."""
    t = Tables(spark, tables_dir)
    return datasets.denial_dataset(t.claims, t.vehicles, t.coverage_lines)


def denial_dataset_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denial-letter rows, keys, codes and states compared case-insensitively
    and ignoring trailing spaces."""
    t = Tables(spark, tables_dir)
    return datasets.denial_dataset(t.claims, t.vehicles, t.coverage_lines, lenient=True)


def denial_dataset_with_reason(spark: SparkSession, tables_dir: str,
                               reason: str = DEFAULT_DENIAL_REASON) -> DataFrame:
    """Denial-letter rows with a caller-supplied reason."""
    t = Tables(spark, tables_dir)
    return datasets.denial_dataset(t.claims, t.vehicles, t.coverage_lines, reason=reason)


def denial_wording_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denial rows per wording template and how many lack coverage."""
    t = Tables(spark, tables_dir)
    return datasets.denial_wording_counts(t.claims, t.vehicles, t.coverage_lines)


def coverage_at_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim-vehicle rows with the coverage in force on the loss date."""
    t = Tables(spark, tables_dir)
    return loss_coverage.coverage_at_loss(t.claims, t.vehicles, t.coverage_terms)


def coverage_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of every policy vehicle with unchanged coverage."""
    return loss_coverage.coverage_timeline(Tables(spark, tables_dir).coverage_terms)


# --- reports -------------------------------------------------------------

def claims_without_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims that have no vehicle row."""
    t = Tables(spark, tables_dir)
    return reports.claims_without_vehicle(t.claims, t.vehicles)


def orphan_vehicle_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ClaimIDs that match no claim."""
    t = Tables(spark, tables_dir)
    return reports.orphan_vehicle_claims(t.vehicles, t.claims)


def uncovered_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim vehicles without a coverage group, with the reason."""
    t = Tables(spark, tables_dir)
    return reports.uncovered_vehicles(t.claims, t.vehicles, t.coverage_lines)


def coverage_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy vehicles with conflicting states or BI limit pairs."""
    return reports.coverage_conflicts(Tables(spark, tables_dir).coverage_lines)


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy vehicles missing printed coverages."""
    return reports.coverage_gaps(Tables(spark, tables_dir).coverage_lines)


def duplicate_coverage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage lines loaded more than once."""
    return reports.duplicate_coverage_lines(Tables(spark, tables_dir).coverage_lines)


def policy_claim_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, vehicles and loss-date span per policy."""
    t = Tables(spark, tables_dir)
    return reports.policy_claim_counts(t.claims, t.vehicles)


def top_policies_by_claims(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k policies with the most claims."""
    return reports.top_policies_by_claims(Tables(spark, tables_dir).claims, k)


def coverage_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount distribution per state and coverage code."""
    return reports.coverage_amount_stats(Tables(spark, tables_dir).coverage_lines)


def coverage_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of each printed amount."""
    return reports.coverage_amount_quantiles(Tables(spark, tables_dir).coverage_lines)


def distinct_vins_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct insured vehicles per state."""
    return reports.distinct_vins_per_state(Tables(spark, tables_dir).coverage_lines)


def claims_by_loss_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per month of loss, with late reports."""
    return reports.claims_by_loss_month(Tables(spark, tables_dir).claims)


def late_reported_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims reported more than 180 days after the loss."""
    return reports.late_reported_claims(Tables(spark, tables_dir).claims)


def insured_claim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim history per normalised insured name."""
    return reports.insured_claim_history(Tables(spark, tables_dir).claims)


def vehicles_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of vehicles per claim."""
    t = Tables(spark, tables_dir)
    return reports.vehicles_per_claim(t.claims, t.vehicles)


def vin_claim_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs appearing on several claims."""
    t = Tables(spark, tables_dir)
    return reports.vin_claim_repeats(t.claims, t.vehicles)


# --- validation ----------------------------------------------------------

def _validated(spark: SparkSession, validated: DataFrame, purpose: str,
               columns: list[str]) -> DataFrame:
    out = new_work_dir(spark, purpose)
    write_split(validated, out)
    # The known schema also reads the folder of an empty extract.
    return spark.read.schema(validated.schema).parquet(out).select(*columns)


def claims_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims checked against the declared schema and the claim rules; accepted
    and quarantined rows are written, and every row is returned with its
    reason."""
    claims = read_table(spark, tables_dir, "claims", verify=True)
    return _validated(spark, validation.validate_claims(claims), "claims-validation",
                      ["ClaimID", "ClaimNumber", "Reason"])


def vehicles_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows checked for claim, VIN and model year."""
    t = Tables(spark, tables_dir, verify=True)
    return _validated(spark, validation.validate_vehicles(t.vehicles, t.claims),
                      "vehicles-validation", ["ClaimID", "VIN", "Year", "Reason"])


def coverage_lines_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage lines checked for keys, codes, states and amounts."""
    t = Tables(spark, tables_dir, verify=True)
    return _validated(spark, validation.validate_coverage_lines(t.coverage_lines),
                      "coverage-lines-validation",
                      ["PolicyNumber", "VIN", "CoverageType", "State", "Reason"])


def letter_requests_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter requests checked for claim number, letter type and claim."""
    t = Tables(spark, tables_dir, verify=True)
    v = validation.validate_letter_requests(t.letter_requests, t.claims, t.letter_templates)
    return _validated(spark, v, "letter-requests-validation",
                      ["RequestID", "ClaimNumber", "LetterType", "Reason"])


# --- letters -------------------------------------------------------------

def letter_request_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter rows for every request, unmatched requests kept with a status."""
    t = Tables(spark, tables_dir)
    return letters.lookup(t.letter_requests, t.claims, t.vehicles, t.coverage_lines)


def letter_request_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per letter type and lookup status."""
    t = Tables(spark, tables_dir)
    return letters.status_counts(t.letter_requests, t.claims)


def letter_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One filled letter text per matched request row."""
    t = Tables(spark, tables_dir)
    rows = letters.lookup(t.letter_requests, t.claims, t.vehicles, t.coverage_lines)
    return letters.render(rows, t.letter_templates)


def letter_export(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Render all letters, export them by letter type and return the current
    export read back."""
    export = letters.LetterExport(spark, export_root or new_work_dir(spark, "letter-export"))
    export.write(letter_render(spark, tables_dir), f"export-{uuid.uuid4().hex}")
    return export.current()


def letter_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters that state coverage not in force on the loss date, with the corrected text."""
    t = Tables(spark, tables_dir)
    return loss_coverage.letter_corrections(t.letter_requests, t.claims, t.vehicles, t.coverage_lines,
                                            t.coverage_terms, t.letter_templates)


def letter_delivery_manifest(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Export all letters, each request in one file, and return which requests each file holds."""
    export = letters.LetterExport(spark, export_root or new_work_dir(spark, "letter-delivery"))
    export.write(letter_render(spark, tables_dir), f"export-{uuid.uuid4().hex}", manifest=True)
    return export.manifest().select("File", "RequestID", "ClaimNumber", "LetterType", "Rows")


def reservation_of_rights_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One letter per reservation-of-rights request, with the claim's current adjuster."""
    t = Tables(spark, tables_dir)
    return letters.reservation_letters(t.letter_requests, t.claims, t.claim_adjusters, t.letter_templates)


def letter_documents(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """One finished document per letter request of any type, exported and read back."""
    t = Tables(spark, tables_dir)
    made = documents.letter_documents(t.letter_requests, t.claims, t.vehicles, t.coverage_terms, t.claim_adjusters,
                                      t.letter_templates)
    export = letters.LetterExport(spark, export_root or new_work_dir(spark, "letter-documents"),
                                  schema=documents.DOCUMENT_SCHEMA)
    return export.read(export.write(made, f"export-{uuid.uuid4().hex}"))


def claim_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One record per claim with its vehicles, adjusters and requests, stored for lookups by claim number."""
    t = Tables(spark, tables_dir)
    path = path or new_work_dir(spark, "claim-files")
    n = t.claims.count()
    found = files.claim_files(t.claims, t.vehicles, t.coverage_terms, t.claim_adjusters, t.letter_requests, files.parts_for(n))
    files.write_claim_files(found, path, n)
    return spark.read.parquet(path).select(*files.FILE_COLUMNS)


def rejected_request_recovery(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Letters for requests that were rejected only for how they were typed.

    The letters go to ``<out_root>/letters``.  The report, one row per rejected request, goes to
    ``<out_root>/report``, in which requests without a letter stay quarantined with their reason."""
    t = Tables(spark, tables_dir)
    root = out_root or new_work_dir(spark, "request-recovery")
    found = documents.corrected_requests(t.letter_requests, t.claims, t.letter_templates)
    found.write.mode("errorifexists").parquet(f"{root}/corrected")
    corrected = spark.read.schema(found.schema).parquet(f"{root}/corrected")
    export = letters.LetterExport(spark, f"{root}/letters")
    made = export.read(export.write(documents.recovered_letters(
        corrected, t.claims, t.vehicles, t.coverage_lines, t.claim_adjusters, t.letter_templates), "recovered"))
    report = documents.recovery_report(corrected, made)
    write_split(report, f"{root}/report", reason_col="StillOpen")
    return spark.read.schema(report.schema).parquet(f"{root}/report").select(*corrected.columns, "Letters")


def acknowledgment_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each claim's acknowledgment letter was requested in time."""
    t = Tables(spark, tables_dir)
    return reports.acknowledgment_deadlines(t.claims, t.letter_requests)


def latest_letter_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest request per claim number and letter type."""
    return letters.latest_requests(Tables(spark, tables_dir).letter_requests)


def template_placeholder_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholders of each template and whether they can be filled."""
    return letters.template_placeholders(Tables(spark, tables_dir).letter_templates)


def parameterised_claim_query(spark: SparkSession, tables_dir: str,
                              policy: str = "FLT-0000000001") -> DataFrame:
    """Claim extract for one policy number bound as a named parameter."""
    return sync.claim_extract_for_policy(spark, Tables(spark, tables_dir).claims, policy)


def claim_extract_any_limit(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Any n claims in extract form, in no particular order."""
    return sync.claim_extract(Tables(spark, tables_dir).claims).limit(n)


def letter_batch(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Nightly letter run over all requests; returns the per-request report."""
    t = Tables(spark, tables_dir)
    root = out_root or new_work_dir(spark, "letter-batch")
    return letters.letter_batch(spark, t.letter_requests, t.claims, t.vehicles,
                                t.coverage_lines, t.letter_templates, root, uuid.uuid4().hex)


# --- refreshes -----------------------------------------------------------

def extract_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the claim and denial extracts, counted from the
    extracts themselves."""
    t = Tables(spark, tables_dir)
    claim = sync.claim_sync_extract(t.claims)
    denial = sync.denial_extract(datasets.denial_dataset(t.claims, t.vehicles, t.coverage_lines))

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(name).alias("Extract"), "Rows", F.lit(len(df.columns)).alias("Columns"))

    return counted("claim", claim).unionByName(counted("denial", denial))


def claim_sync(spark: SparkSession, tables_dir: str, target: sync.Target, state_dir: str,
               limit: int | None = 100) -> sync.RefreshResult:
    """Guarded refresh of the claim-extract target with up to ``limit`` claims."""
    claims = Tables(spark, tables_dir).claims
    return sync.GuardedRefresh(spark, target, state_dir).run(
        sync.claim_sync_extract(claims, limit))


def denial_sync(spark: SparkSession, tables_dir: str, target: sync.Target,
                state_dir: str) -> sync.RefreshResult:
    """Guarded refresh of the denial-letter target with every denial row."""
    t = Tables(spark, tables_dir)
    rows = datasets.denial_dataset(t.claims, t.vehicles, t.coverage_lines)
    return sync.GuardedRefresh(spark, target, state_dir).run(sync.denial_extract(rows))


def refresh_reject_report(spark: SparkSession, tables_dir: str, target: sync.Target, state_dir: str,
                          definition: T.StructType) -> DataFrame:
    """Refresh the claim-extract target with every claim, unless some value doesn't fit its
    ``definition``; returns those values, for which the target was left as it was."""
    refresh = sync.GuardedRefresh(spark, target, state_dir, definition.fields)
    try:
        refresh.run(sync.claim_extract(Tables(spark, tables_dir).claims))
    except sync.ExtractShapeError as err:
        if err.stage is None:
            raise
        return sync.rejected_values(spark, err.stage)
    return spark.createDataFrame([], f"{definition[0].name} string, Field string, Problem string, Length int")


REFRESH_LOG_SCHEMA = "Target string, Rows bigint, Columns int, Outcome string"


def refresh_all(spark: SparkSession, tables_dir: str, claim_target: sync.Target,
                denial_target: sync.Target, state_dir: str) -> tuple[DataFrame, bool]:
    """Run the claim refresh, then the denial refresh; a failure of one does
    not stop the other.  Returns one log row per refresh and whether all
    succeeded."""
    log = logging.getLogger("letterflow.refresh")
    records, ok = [], True
    for label, runner, target in (
            ("claim_extract", claim_sync, claim_target),
            ("denial_letters", denial_sync, denial_target)):
        try:
            res = runner(spark, tables_dir, target, f"{state_dir.rstrip('/')}/{label}")
            records.append((label, res.rows, res.columns, "replaced"))
        except sync.EmptyExtractError as err:
            records.append((label, 0, err.columns, "empty_source"))
            ok = False
        except Exception as err:
            log.exception("refresh %s failed", label)
            staged = getattr(err, "staged", None)
            records.append((label, staged and staged.rows, staged and staged.columns, "failed"))
            ok = False
    return spark.createDataFrame(records, REFRESH_LOG_SCHEMA), ok


def related_claim_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of claims linked through shared vehicles."""
    t = Tables(spark, tables_dir)
    return reports.related_claim_clusters(t.claims, t.vehicles)


def claim_letter_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose letters would print with empty fields, and why."""
    t = Tables(spark, tables_dir)
    return reports.claim_letter_readiness(t.claims, t.vehicles, t.coverage_lines)

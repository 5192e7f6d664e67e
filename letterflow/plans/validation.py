"""Rule-based validation of raw extracts into accepted and quarantined rows.

Each extract has an ordered list of rules; a row's ``Reason`` is the first rule
it fails (NULL when it passes).  Rules that need another table (does the claim
exist? is the letter type known?) get it through a left join against that
table's distinct keys, which are unique, so no row is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterflow.functions.text import blank
from letterflow.operators.joins import left_join_spread_nulls
from letterflow.operators.rules import Rule, first_failure

COVERAGE_TYPES = ("BI", "PD", "COMP", "COLL", "UM", "MED")
# A VIN is 17 characters from the digits and the capital letters other than
# I, O and Q.
VIN_PATTERN = r"^[A-HJ-NPR-Z0-9]{17}\z"
STATE_PATTERN = r"^[A-Z]{2}\z"
EARLIEST_LOSS = "1950-01-01"


def claims_rules() -> list[Rule]:
    loss = F.col("LossDate")
    return [
        ("missing_policy", blank("PolicyNumber")),
        ("missing_loss_date", loss.isNull()),
        ("bad_loss_date", (loss < F.lit(EARLIEST_LOSS).cast("date"))
                          | (loss > F.to_date("ReportedAt"))),
        ("missing_insured", blank("InsuredName")),
    ]


def validate_claims(claims: DataFrame) -> DataFrame:
    """Claims with ``Reason``, the first failed rule (NULL when accepted)."""
    return claims.withColumn("Reason", first_failure(claims_rules()))


def vehicles_rules() -> list[Rule]:
    vin = F.col("VIN")
    year = F.col("Year")
    return [
        ("unknown_claim", F.col("__claim_known").isNull()),
        ("missing_vin", vin.isNull() | blank(vin) | (F.lower(vin) == F.lit("unknown"))),
        ("bad_vin", ~vin.rlike(VIN_PATTERN)),
        ("bad_year", year.isNull() | (year < 1900) | (year > 2100)),
    ]


def validate_vehicles(vehicles: DataFrame, claims: DataFrame) -> DataFrame:
    """Vehicle rows with ``Reason``; an unknown ClaimID is the first rule."""
    known = claims.select("ClaimID").withColumn("__claim_known", F.lit(True))
    joined = vehicles.join(known, "ClaimID", "left")
    return joined.withColumn("Reason", first_failure(vehicles_rules())).drop("__claim_known")


def coverage_lines_rules() -> list[Rule]:
    t = F.col("CoverageType")
    amounts = [F.col(c) < 0 for c in ("Limit1", "Limit2", "Limit3", "Deductible")]
    negative = amounts[0]
    for a in amounts[1:]:
        negative = F.coalesce(negative, F.lit(False)) | F.coalesce(a, F.lit(False))
    return [
        ("missing_key", F.col("PolicyNumber").isNull() | F.col("VIN").isNull()),
        ("unknown_type", t.isNull() | ~t.isin(*COVERAGE_TYPES)),
        ("missing_state", F.col("State").isNull()),
        ("bad_state", ~F.col("State").rlike(STATE_PATTERN)),
        ("negative_amount", negative),
    ]


def validate_coverage_lines(coverage_lines: DataFrame) -> DataFrame:
    """Coverage lines with ``Reason``; no join needed."""
    return coverage_lines.withColumn("Reason", first_failure(coverage_lines_rules()))


def checked_requests(requests: DataFrame, claims: DataFrame, templates: DataFrame) -> DataFrame:
    """Letter requests with ``__type_known`` and ``__claim_known``, true where a template and a claim
    carry exactly the same text, else NULL."""
    types = templates.select("LetterType").distinct().withColumn("__type_known", F.lit(True))
    numbers = claims.select("ClaimNumber").distinct().withColumn("__claim_known", F.lit(True))
    r = left_join_spread_nulls(requests, types, ["LetterType"], spread_by=["RequestID"])
    return left_join_spread_nulls(r, numbers, ["ClaimNumber"], spread_by=["RequestID"])


def request_rules() -> list[Rule]:
    return [
        ("missing_claim_number", blank("ClaimNumber")),
        ("missing_letter_type", F.col("LetterType").isNull()),
        ("unknown_letter_type", F.col("__type_known").isNull()),
        ("unknown_claim", F.col("__claim_known").isNull()),
    ]


def validate_letter_requests(requests: DataFrame, claims: DataFrame, templates: DataFrame) -> DataFrame:
    """Letter requests with ``Reason``: blank claim number, missing or unknown
    letter type, or a claim number that is on no claim (exact comparison)."""
    checked = checked_requests(requests, claims, templates)
    return checked.withColumn("Reason", first_failure(request_rules())).drop("__type_known", "__claim_known")

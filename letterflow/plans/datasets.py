"""Coverage pivot and the acknowledgment and denial letter datasets.

The plan, for every claim:

1. coverage lines are grouped by policy vehicle ``(PolicyNumber, VIN)`` and
   pivoted into five amounts (plus the governing state for denials) - *before*
   any join, so several lines can never multiply claim rows;
2. claims are left-joined to their vehicles on ``ClaimID`` (one row per
   vehicle, one row with no vehicle for a claim without any);
3. those rows are left-joined to the pivot on the claim's policy number and
   the vehicle's VIN.

Shuffles: coverage lines by policy vehicle (after map-side partial
aggregation), claims and vehicles by ``ClaimID``, then the claim-vehicle rows
and the (much smaller) pivot output by the struct join key that spreads rows
with a NULL policy number or VIN.  Nothing is broadcast by hand: all three
inputs grow with the business, and AQE switches a join to broadcast only when a
side's measured size is below ``spark.sql.autoBroadcastJoinThreshold``.  Only
the denial wording needs the governing state; its string maximum makes the
pivot a sort-based aggregation, and jobs that do not use the state have it
pruned from the plan and keep the hash aggregation.

``lenient=True`` compares policy numbers, VINs, coverage codes and states
ignoring case and trailing spaces, as a case-insensitive database would.
Printed values stay as stored.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterflow.functions.text import lenient_key, vehicle_label
from letterflow.functions.wording import (DEFAULT_DENIAL_REASON, STATE_WORDINGS,
                                          state_wording, template_name)
from letterflow.operators.joins import KEY, left_join_spread_nulls, left_key, right_key
from letterflow.operators.likely import keep_likely
from letterflow.operators.pivot import COVERAGE_PIVOT, conditional_max_pivot

AMOUNTS = [p.name for p in COVERAGE_PIVOT]
ACK_COLUMNS = ["ClaimNumber", "PolicyNumber", "InsuredName", "LossDate", "Vehicle", *AMOUNTS]
DENIAL_COLUMNS = ["ClaimNumber", "PolicyNumber", "InsuredName", "LossDate", "Vehicle",
                  "CoverageDescription", "DenialReason"]

# Internal join-key and marker columns.
_PK, _VK, _CK = "__policy_key", "__vin_key", "__claim_key"
# Stands for a missing ClaimID in joins; no vehicle has it.
NO_CLAIM = -(1 << 63)
MATCHED = "__coverage_matched"
VEHICLE_ROW = "__vehicle_row"


def _key(c: str, lenient: bool) -> Column:
    return lenient_key(c) if lenient else F.col(c)


def coverage_groups(coverage_lines: DataFrame, lenient: bool = False,
                    with_state: bool = True) -> DataFrame:
    """Coverage pivoted per policy vehicle, keyed by the comparison keys.

    Columns: the policy and VIN keys (the stored values, or their lenient
    forms), the struct join key ``__join_key`` that ``attach_coverage`` joins
    on, the five amounts, and ``State`` - the greatest non-NULL state over all
    lines of the group whatever their type (binary order, or lower-cased and
    right-trimmed when lenient).  Grouping is on the plain key columns, which
    sort and hash faster than the struct."""
    lines = coverage_lines.select(
        _key("PolicyNumber", lenient).alias(_PK), _key("VIN", lenient).alias(_VK),
        _key("CoverageType", lenient).alias("__type"),
        "Limit1", "Limit2", "Limit3", "Deductible",
        _key("State", lenient).alias("State"))
    spec = COVERAGE_PIVOT
    if lenient:
        spec = tuple(type(p)(p.name, p.code.lower(), p.value) for p in COVERAGE_PIVOT)
    extra = [F.max("State").alias("State")] if with_state else []
    g = conditional_max_pivot(lines, [_PK, _VK], F.col("__type"), spec, extra)
    return g.withColumn(KEY, right_key([_PK, _VK], [_PK, _VK]))


def coverage_pivot(coverage_lines: DataFrame) -> DataFrame:
    """One row per distinct (PolicyNumber, VIN) of the coverage lines, with the
    five pivoted amounts; NULL keys form groups of their own."""
    g = coverage_groups(coverage_lines, with_state=False)
    return g.select(F.col(_PK).alias("PolicyNumber"), F.col(_VK).alias("VIN"), *AMOUNTS)


def coverage_state_pivot(coverage_lines: DataFrame) -> DataFrame:
    """The coverage pivot plus the group's governing ``State``."""
    g = coverage_groups(coverage_lines, with_state=True)
    return g.select(F.col(_PK).alias("PolicyNumber"), F.col(_VK).alias("VIN"),
                    *AMOUNTS, "State")


def coverage_wording(coverage_lines: DataFrame) -> DataFrame:
    """Per policy vehicle: its state and the state-specific coverage sentence."""
    p = coverage_state_pivot(coverage_lines)
    return p.select("PolicyNumber", "VIN", "State",
                    state_wording(F.col("State")).alias("CoverageDescription"))


def claim_vehicle_rows(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every claim with each of its vehicles, keeping claims without any.

    Keeps all claim columns, adds the vehicle's ``VIN``, the printed
    ``Vehicle`` label and the boolean ``__vehicle_row`` (false for the row of a
    claim without vehicles).  Repeated vehicle rows repeat; vehicles whose
    ClaimID is on no claim drop out.

    Written as an inner join plus the claims without vehicles rather than one
    left join: a claim holding a large share of all vehicle rows is then a
    skewed key of an inner join, which AQE splits, and the claims without
    vehicles are found against the vehicles' distinct ClaimIDs.  Both branches
    join on a key that is never NULL, so they read the same rows and Spark
    shuffles the claims once; a claim without a ClaimID has no vehicles."""
    v = vehicles.select(F.nullif("ClaimID", F.lit(NO_CLAIM)).alias(_CK), "VIN", vehicle_label().alias("Vehicle"))
    keyed = claims.withColumn(_CK, F.coalesce("ClaimID", F.lit(NO_CLAIM)))
    with_vehicle = keyed.join(v, _CK, "inner").withColumn(VEHICLE_ROW, F.lit(True))
    without = (keyed.join(v.select(_CK).distinct(), _CK, "left_anti")
               .withColumn("VIN", F.lit(None).cast("string"))
               .withColumn("Vehicle", vehicle_label(F.lit(None), F.lit(None), F.lit(None)))
               .withColumn(VEHICLE_ROW, F.lit(False)))
    return with_vehicle.unionByName(without).drop(_CK)


def attach_coverage(rows: DataFrame, groups: DataFrame, lenient: bool = False,
                    spread_by: Sequence[str] = ("ClaimID", "VIN", "Vehicle")) -> DataFrame:
    """Left-join claim-vehicle rows to coverage groups on (policy, VIN).

    Rows keep their own PolicyNumber; a NULL on either side matches nothing,
    and such rows are spread over all partitions by ``spread_by``.  Adds the
    amounts, ``State`` when the groups carry it, and the boolean
    ``__coverage_matched``."""
    keyed = rows.withColumn(KEY, left_key([_key("PolicyNumber", lenient), _key("VIN", lenient)],
                                          [_PK, _VK], list(spread_by)))
    g = groups.drop(_PK, _VK).withColumn(MATCHED, F.lit(True))
    out = keyed.join(g, KEY, "left").drop(KEY)
    return out.withColumn(MATCHED, F.coalesce(MATCHED, F.lit(False)))


def letter_base(claims: DataFrame, vehicles: DataFrame, coverage_lines: DataFrame,
                lenient: bool = False) -> DataFrame:
    """Claim-vehicle rows with coverage amounts, State and the match marker.

    Shared by both letter datasets; columns a caller does not select (such as
    State for acknowledgments) are pruned from the plan, aggregate included."""
    rows = claim_vehicle_rows(claims, vehicles)
    return attach_coverage(rows, coverage_groups(coverage_lines, lenient), lenient)


def restrict_to_claims(claims: DataFrame, vehicles: DataFrame,
                       coverage_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vehicles of ``claims`` and the coverage lines of their policy vehicles, with a few others.

    Both large tables are cut down while they are scanned, so what an incremental run shuffles
    goes with its own claims.  The rows that slip through match nothing in the joins that
    follow.  Every line of a matching policy vehicle is kept, so the coverage groups of these
    claims are unchanged."""
    v = keep_likely(vehicles, claims, ["ClaimID"])
    keys = claims.select("ClaimID", "PolicyNumber").join(v.select("ClaimID", "VIN"), "ClaimID") \
        .where(F.col("PolicyNumber").isNotNull() & F.col("VIN").isNotNull())
    return v, keep_likely(coverage_lines, keys, ["PolicyNumber", "VIN"])


def claim_coverage_base(claims: DataFrame, vehicles: DataFrame,
                        coverage_lines: DataFrame) -> DataFrame:
    """Claim-vehicle rows with the identifiers and the coverage amounts."""
    base = letter_base(claims, vehicles, coverage_lines)
    return base.select("ClaimID", "ClaimNumber", "PolicyNumber", "VIN", "Vehicle", *AMOUNTS)


def acknowledgment_dataset(claims: DataFrame, vehicles: DataFrame,
                           coverage_lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Rows for acknowledgment letters: claim, vehicle label, coverage amounts."""
    return letter_base(claims, vehicles, coverage_lines, lenient).select(*ACK_COLUMNS)


def description(state: Column, lenient: bool = False) -> Column:
    """Coverage sentence for a group state (lower-cased keys when lenient)."""
    if lenient:
        wordings = {code.lower(): parts for code, parts in STATE_WORDINGS.items()}
        return state_wording(state, wordings)
    return state_wording(state)


def with_denial_wording(base: DataFrame, reason: str = DEFAULT_DENIAL_REASON,
                        lenient: bool = False) -> DataFrame:
    return (base.withColumn("CoverageDescription", description(F.col("State"), lenient))
                .withColumn("DenialReason", F.lit(reason)))


def denial_dataset(claims: DataFrame, vehicles: DataFrame, coverage_lines: DataFrame,
                   reason: str = DEFAULT_DENIAL_REASON, lenient: bool = False) -> DataFrame:
    """Rows for denial letters: claim, vehicle label, state-specific coverage
    sentence and the denial reason (a caller-supplied literal, never parsed)."""
    base = letter_base(claims, vehicles, coverage_lines, lenient)
    return with_denial_wording(base, reason, lenient).select(*DENIAL_COLUMNS)


def denial_wording_counts(claims: DataFrame, vehicles: DataFrame,
                          coverage_lines: DataFrame) -> DataFrame:
    """Denial rows per wording template, and how many of them had no coverage."""
    base = letter_base(claims, vehicles, coverage_lines)
    return (base.groupBy(template_name(F.col("State")).alias("Template"))
                .agg(F.count(F.lit(1)).alias("Rows"),
                     F.count(F.when(~F.col(MATCHED), F.lit(1))).alias("Uncovered")))

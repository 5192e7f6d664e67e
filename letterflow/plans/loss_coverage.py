"""Coverage in force on the loss date, and letters that state other coverage.

The coverage lines with their dates (``coverage_terms``) say from which day a line counts and
up to which.  A letter about a loss has to state the lines in force on that day.

Neither a policy vehicle with very many lines nor one with very many claims is joined row by
row.  Lines are first reduced to one row per policy vehicle and pair of dates, and claims to
the loss dates that are asked for; these meet, and each date's greatest amounts go back to the
claim rows, one row each.  Both sides of the join therefore hold distinct dates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterflow.functions.wording import DEFAULT_DENIAL_REASON, state_wording
from letterflow.operators import template as tpl
from letterflow.operators.dealing import dealt, parts_of
from letterflow.operators.joins import left_join_spread_nulls
from letterflow.operators.pivot import conditional_max_pivot
from letterflow.plans.datasets import (AMOUNTS, attach_coverage, claim_vehicle_rows, coverage_groups,
                                       with_denial_wording)
from letterflow.plans.letters import LOOKUP_COLUMNS, letter_columns, requested_rows

KEYS = ["PolicyNumber", "VIN"]
COVERAGE = [*AMOUNTS, "State"]
AT_LOSS_COLUMNS = ["ClaimID", "ClaimNumber", "PolicyNumber", "LossDate", "VIN", "Vehicle", "Status",
                   "State", *AMOUNTS, "CoverageDescription"]


def in_force(day: Column) -> Column:
    """Whether a line counts on ``day``; a missing date sets no bound, and no line counts on a
    missing day."""
    started = F.col("EffectiveDate").isNull() | (F.col("EffectiveDate") <= day)
    running = F.col("ExpiryDate").isNull() | (day < F.col("ExpiryDate"))
    return F.coalesce(day.isNotNull() & started & running, F.lit(False))


def dated_groups(coverage_terms: DataFrame) -> DataFrame:
    """Lines pivoted per policy vehicle and pair of dates, with the greatest state."""
    return conditional_max_pivot(coverage_terms, [*KEYS, "EffectiveDate", "ExpiryDate"], F.col("CoverageType"),
                                 extra=[F.max("State").alias("State")])


def attach_coverage_at_loss(rows: DataFrame, coverage_terms: DataFrame, spread_by: list[str],
                            prefix: str = "") -> DataFrame:
    """Add amounts, ``State``, ``CoverageDescription`` and ``Status`` as of each row's ``LossDate``.

    ``Status`` is ``no_lines`` for a vehicle without coverage lines, ``no_loss_date``,
    ``not_in_force`` if all its lines had ended or not begun, or ``in_force``.  The names of the
    new columns get ``prefix``.  Rows stay as many as they are."""
    day = F.coalesce(F.unix_date("LossDate"), F.lit(-(1 << 31)))  # a missing date is a key like any other
    asked = rows.where(F.col("PolicyNumber").isNotNull() & F.col("VIN").isNotNull()) \
        .select(*KEYS, "LossDate").distinct()
    counts = in_force(F.col("LossDate"))
    found = asked.join(dated_groups(coverage_terms), KEYS).groupBy(*KEYS, "LossDate").agg(
        *[F.max(F.when(counts, F.col(c))).alias(c) for c in COVERAGE], F.max(counts).alias("__in_force"))
    found = found.withColumn("CoverageDescription", state_wording(F.col("State")))
    new = [*COVERAGE, "CoverageDescription", "__in_force"]
    found = found.select(*KEYS, day.alias("__day"), *[F.col(c).alias(f"{prefix}{c}") for c in new])
    joined = left_join_spread_nulls(rows.withColumn("__day", day), found, [*KEYS, "__day"], spread_by)
    covered, text = F.col(f"{prefix}__in_force"), f"{prefix}CoverageDescription"
    status = (F.when(covered.isNull(), "no_lines").when(F.col("LossDate").isNull(), "no_loss_date")
              .when(~covered, "not_in_force").otherwise("in_force"))
    nothing = state_wording(F.lit(None).cast("string"), column=lambda name: F.lit(None).cast("long"))
    return (joined.withColumn(f"{prefix}Status", status).withColumn(text, F.coalesce(text, nothing))
            .drop("__day", f"{prefix}__in_force"))


def coverage_at_loss(claims: DataFrame, vehicles: DataFrame, coverage_terms: DataFrame) -> DataFrame:
    """Every claim with each of its vehicles and the coverage in force on the loss date."""
    rows = claim_vehicle_rows(claims, vehicles)
    return attach_coverage_at_loss(rows, coverage_terms, ["ClaimID", "Vehicle"]).select(*AT_LOSS_COLUMNS)


NEVER_BEGAN, NEVER_ENDS = -(1 << 31), (1 << 31) - 1


def coverage_timeline(coverage_terms: DataFrame) -> DataFrame:
    """Periods of each policy vehicle with unchanged amounts and state.

    The dates on which any line begins or ends cut a vehicle's history into spans, each span
    gets the greatest values of the lines in force in it, and equal neighbours are joined.
    ``ValidFrom`` is NULL for a period without a beginning and ``ValidTo``, the first day after
    it, for one without an end.  Days without a line in force are in no period.  All steps work
    on distinct dates, of which even a vehicle with very many lines has few.  A vehicle's dates
    are brought together once, in parts of a fixed size, so a task's memory doesn't grow."""
    # Structs are equal if their fields are, missing ones included.
    lines = dated_groups(dealt(coverage_terms)).select(
        F.struct(*KEYS).alias("vehicle"), *COVERAGE, F.coalesce(F.unix_date("EffectiveDate"), F.lit(NEVER_BEGAN)).alias("begin"),
        F.coalesce(F.unix_date("ExpiryDate"), F.lit(NEVER_ENDS)).alias("end")).where("begin < end").repartition(parts_of(coverage_terms), "vehicle")
    vehicle = Window.partitionBy("vehicle").orderBy("first")
    spans = lines.select("vehicle", F.explode(F.array("begin", "end")).alias("first")).distinct().withColumn(
        "after", F.lead("first").over(vehicle)).where("after is not null")
    valued = spans.join(lines, "vehicle").where("begin <= first and first < end").groupBy(
        "vehicle", "first", "after").agg(*[F.max(c).alias(c) for c in COVERAGE])
    values = F.struct(*COVERAGE)
    goes_on = F.lag("after").over(vehicle).eqNullSafe(F.col("first")) & F.lag(values).over(vehicle).eqNullSafe(values)
    periods = valued.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("new").over(vehicle))
    date = lambda day, missing: F.when(day != missing, F.date_from_unix_date(day))
    return periods.groupBy("vehicle", "period", *COVERAGE).agg(F.min("first").alias("first"), F.max("after").alias("after")).select(
        "vehicle.*", date(F.col("first"), NEVER_BEGAN).alias("ValidFrom"), date(F.col("after"), NEVER_ENDS).alias("ValidTo"),
        "State", *AMOUNTS)


def letter_corrections(requests: DataFrame, claims: DataFrame, vehicles: DataFrame, coverage_lines: DataFrame,
                       coverage_terms: DataFrame, templates: DataFrame,
                       reason: str = DEFAULT_DENIAL_REASON) -> DataFrame:
    """Letters whose text changes once the coverage in force on the loss date is filled in.

    One row per differing letter; requests and vehicles that repeat give letters of their own.
    Letters stay out where the right coverage isn't known: without coverage lines or loss date.
    Both texts are filled from the same row, so the requests are joined to their claims once."""
    rows, _ = requested_rows(requests, claims, vehicles)
    spread = ["RequestID", "Vehicle"]
    rows = with_denial_wording(attach_coverage(rows, coverage_groups(coverage_lines), spread_by=spread), reason)
    rows = attach_coverage_at_loss(rows, coverage_terms, spread, prefix="Right")
    known = rows.where(F.col("RightStatus").isin("in_force", "not_in_force"))
    t = templates.select("LetterType", tpl.tokenize(F.col("Template")).alias("__tokens"))
    right = {c: F.col(f"Right{c}") for c in [*AMOUNTS, "CoverageDescription"]}
    text = lambda changed: tpl.fill(F.col("__tokens"), LOOKUP_COLUMNS, letter_columns(changed))
    # The texts read the letter's own Status, so they are filled before that name is given away.
    both = known.join(t, "LetterType").withColumn("SentText", text({})).withColumn("CorrectText", text(right))
    return both.where("SentText != CorrectText").select(
        "RequestID", "ClaimNumber", "LetterType", "VIN", F.col("RightStatus").alias("Status"), "SentText", "CorrectText")

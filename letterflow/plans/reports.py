"""Operational and data-quality reports over claims, vehicles and coverage.

All reports aggregate with built-in functions so Spark combines map-side before
shuffling: a hot key (the fleet policy, a VIN on many claims) is reduced to one
row per mapper before it reaches a reducer.  Approximate statistics use
mergeable sketches (quantile summaries, HyperLogLog) so only sketches cross the
network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterflow.functions.names import name_key
from letterflow.functions.text import blank
from letterflow.operators.components import bipartite_components
from letterflow.operators.dealing import dealt
from letterflow.operators.joins import left_join_spread_nulls
from letterflow.operators.likely import keep_likely
from letterflow.plans.datasets import AMOUNTS, MATCHED, VEHICLE_ROW, letter_base
from letterflow.plans.letters import ACKNOWLEDGMENT

# Coverage codes and the amount each one is measured by.
AMOUNT_BY_TYPE = {"BI": "Limit1", "UM": "Limit1", "MED": "Limit1",
                  "PD": "Limit3", "COMP": "Deductible", "COLL": "Deductible"}
PRINTED_TYPES = ("BI", "PD", "COMP", "COLL")


def _amount() -> F.Column:
    expr = None
    for code, col in AMOUNT_BY_TYPE.items():
        cond = F.col("CoverageType") == F.lit(code)
        expr = F.when(cond, F.col(col)) if expr is None else expr.when(cond, F.col(col))
    return expr


def claims_without_vehicle(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Claims with no vehicle row (anti-join on ClaimID)."""
    return (claims.join(vehicles.select("ClaimID"), "ClaimID", "left_anti")
                  .select("ClaimID", "ClaimNumber", "PolicyNumber", "LossDate"))


def orphan_vehicle_claims(vehicles: DataFrame, claims: DataFrame) -> DataFrame:
    """ClaimIDs carried by vehicle rows but by no claim, with row and VIN counts."""
    orphans = vehicles.join(claims.select("ClaimID"), "ClaimID", "left_anti")
    return orphans.groupBy("ClaimID").agg(F.count(F.lit(1)).alias("Rows"),
                                          F.countDistinct("VIN").alias("Vins"))


def vehicles_per_claim(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Histogram of vehicle rows per claim, claims without vehicles included.

    Vehicles are counted per ClaimID before the join, so the join sees one row
    per claim on each side."""
    counts = vehicles.groupBy("ClaimID").agg(F.count(F.lit(1)).alias("n"))
    per_claim = claims.select("ClaimID").join(counts, "ClaimID", "left") \
        .select(F.coalesce("n", F.lit(0)).cast("long").alias("Vehicles"))
    return per_claim.groupBy("Vehicles").agg(F.count(F.lit(1)).alias("Claims"))


def policy_claim_counts(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per policy: claims, vehicle rows on them and the span of loss dates."""
    counts = vehicles.groupBy("ClaimID").agg(F.count(F.lit(1)).alias("n"))
    c = claims.where(F.col("PolicyNumber").isNotNull()) \
        .select("ClaimID", "PolicyNumber", "LossDate")
    joined = c.join(counts, "ClaimID", "left")
    return joined.groupBy("PolicyNumber").agg(
        F.count(F.lit(1)).alias("Claims"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("Vehicles"),
        F.min("LossDate").alias("FirstLoss"),
        F.max("LossDate").alias("LastLoss"))


def top_policies_by_claims(claims: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` policies with the most claims, ties by policy number.

    The limit plans as a top-k per partition followed by a merge of k rows per
    partition; only those rows are ranked."""
    counts = claims.where(F.col("PolicyNumber").isNotNull()) \
        .groupBy("PolicyNumber").agg(F.count(F.lit(1)).alias("Claims"))
    top = counts.orderBy(F.desc("Claims"), F.asc("PolicyNumber")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("Claims"), F.asc("PolicyNumber")))
    return top.select(rank.cast("int").alias("Rank"), "PolicyNumber", "Claims")


def claims_by_loss_month(claims: DataFrame, late_days: int = 180) -> DataFrame:
    """Claims per month of loss and how many were reported late."""
    return claims.groupBy(F.trunc("LossDate", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("Claims"),
        F.count(F.when(_reported_late(late_days), F.lit(1))).alias("Late"))


def _reported_late(days: int) -> F.Column:
    start = F.col("LossDate").cast("timestamp_ntz")
    return F.col("ReportedAt") > start + F.make_dt_interval(F.lit(days))


def late_reported_claims(claims: DataFrame, late_days: int = 180) -> DataFrame:
    """Claims reported more than ``late_days`` days after the loss, with the lag."""
    late = claims.where(F.col("LossDate").isNotNull() & _reported_late(late_days))
    return late.select("ClaimID", "ClaimNumber", "LossDate", "ReportedAt",
                       F.datediff(F.to_date("ReportedAt"), "LossDate").alias("LagDays"))


def insured_claim_history(claims: DataFrame) -> DataFrame:
    """Claims, distinct policies and first loss per insured name key."""
    keyed = claims.select(name_key("InsuredName").alias("NameKey"), "PolicyNumber", "LossDate")
    keyed = keyed.where(F.col("NameKey").isNotNull() & (F.col("NameKey") != ""))
    return keyed.groupBy("NameKey").agg(F.count(F.lit(1)).alias("Claims"),
                                        F.countDistinct("PolicyNumber").alias("Policies"),
                                        F.min("LossDate").alias("FirstLoss"))


def vin_claim_repeats(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """VINs on two or more distinct claims, with the loss-date span."""
    pairs = vehicles.where(F.col("VIN").isNotNull() & (F.col("VIN") != F.lit("UNKNOWN"))) \
        .select("VIN", "ClaimID").dropDuplicates()
    pairs = pairs.join(claims.select("ClaimID", "LossDate"), "ClaimID")
    return (pairs.groupBy("VIN").agg(F.count(F.lit(1)).alias("Claims"),
                                     F.min("LossDate").alias("FirstLoss"),
                                     F.max("LossDate").alias("LastLoss"))
                 .where(F.col("Claims") >= 2))


def uncovered_vehicles(claims: DataFrame, vehicles: DataFrame,
                       coverage_lines: DataFrame) -> DataFrame:
    """Claim vehicles that matched no coverage group, with the first reason."""
    base = letter_base(claims, vehicles, coverage_lines)
    misses = base.where(F.col(VEHICLE_ROW) & ~F.col(MATCHED))
    policies = coverage_lines.where(F.col("PolicyNumber").isNotNull()) \
        .select("PolicyNumber").distinct().withColumn("__known", F.lit(True))
    j = left_join_spread_nulls(misses, policies, ["PolicyNumber"],
                               spread_by=["ClaimID", "VIN", "Vehicle"])
    reason = (F.when(F.col("PolicyNumber").isNull(), "no_policy")
               .when(F.col("VIN").isNull(), "no_vin")
               .when(F.col("__known").isNull(), "policy_unknown")
               .otherwise("vin_not_on_policy"))
    return j.select("ClaimID", "ClaimNumber", "PolicyNumber", "VIN", reason.alias("Reason"))


def coverage_conflicts(coverage_lines: DataFrame) -> DataFrame:
    """Policy vehicles with several states or several distinct BI limit pairs.

    Counting distinct values keeps a row for every value of every vehicle in memory, so it is
    done for those vehicles only whose least and greatest value differ."""
    coverage_lines = dealt(coverage_lines.select("PolicyNumber", "VIN", "State", "CoverageType", "Limit1", "Limit2"))
    vehicle, bi = ["PolicyNumber", "VIN"], F.col("CoverageType") == F.lit("BI")
    # Hashes leave missing values out, so a pair's hash also says which of its limits are there.
    hashes = {"state": F.when(F.col("State").isNotNull(), F.xxhash64("State")),
              "pair": F.when(bi, F.xxhash64("Limit1", "Limit2", F.isnull("Limit1"), F.isnull("Limit2")))}
    several = coverage_lines.groupBy(*vehicle).agg(
        *[f(h).alias(f"{name}_{f.__name__}") for name, h in hashes.items() for f in (F.min, F.max)]) \
        .where("state_min < state_max or pair_min < pair_max")
    # Distinct (Limit1, Limit2) pairs with NULL as a value of its own: count
    # distinct structs of the BI lines (a struct with NULL fields is not NULL).
    pair = F.when(bi, F.struct("Limit1", "Limit2"))
    g = keep_likely(coverage_lines, several, vehicle).groupBy(*vehicle).agg(
        F.countDistinct("State").alias("States"),
        F.countDistinct(pair).alias("BiPairs"))
    return g.where((F.col("States") > 1) | (F.col("BiPairs") > 1))


def coverage_gaps(coverage_lines: DataFrame) -> DataFrame:
    """Policy vehicles missing one or more of the printed coverage codes."""
    present = [F.max(F.when(F.col("CoverageType") == F.lit(code), F.lit(1))
                      .otherwise(F.lit(0))).alias(code) for code in PRINTED_TYPES]
    g = coverage_lines.groupBy("PolicyNumber", "VIN").agg(*present)
    missing = F.filter(F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in PRINTED_TYPES]),
                       lambda x: x.isNotNull())
    return g.select("PolicyNumber", "VIN", missing.alias("Missing")) \
            .where(F.size("Missing") > 0)


def duplicate_coverage_lines(coverage_lines: DataFrame) -> DataFrame:
    """Coverage lines present two or more times, with their number of copies."""
    cols = coverage_lines.columns
    return (coverage_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("Copies"))
                          .where(F.col("Copies") >= 2))


def coverage_amount_stats(coverage_lines: DataFrame) -> DataFrame:
    """Per state and coverage code: lines, amounts, min, max and mean amount.

    The mean is an exact decimal sum divided by the count, so it does not
    drift with the number of lines."""
    lines = coverage_lines.where(F.col("CoverageType").isin(*AMOUNT_BY_TYPE)) \
        .select("State", "CoverageType", _amount().alias("Amount"))
    g = lines.groupBy("State", "CoverageType").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count("Amount").alias("Amounts"),
        F.min("Amount").alias("MinAmount"),
        F.max("Amount").alias("MaxAmount"),
        F.sum(F.col("Amount").cast("decimal(38,0)")).alias("__sum"))
    mean = F.col("__sum").cast("double") / F.col("Amounts").cast("double")
    return g.select("State", "CoverageType", "Lines", "Amounts", "MinAmount", "MaxAmount",
                    F.when(F.col("Amounts") > 0, mean).alias("MeanAmount"))


def coverage_amount_quantiles(coverage_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each printed amount.

    ``percentile_approx`` merges per-partition quantile summaries; its rank
    error is at most ``1/accuracy`` of the count."""
    lines = coverage_lines.where(F.col("CoverageType").isin(*PRINTED_TYPES)) \
        .select("CoverageType", _amount().alias("Amount")).where(F.col("Amount").isNotNull())
    g = lines.groupBy("CoverageType").agg(
        F.count(F.lit(1)).alias("N"),
        F.percentile_approx("Amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("CoverageType", "N", F.col("q")[0].alias("P50"),
                    F.col("q")[1].alias("P90"), F.col("q")[2].alias("P99"))


def distinct_vins_per_state(coverage_lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Lines and approximate distinct VINs per state.

    Uses HyperLogLog sketches (``hll_sketch_agg``): each mapper builds a sketch
    per state and only sketches are shuffled.  With ``lg_config_k=14`` the
    relative standard error is about 0.8%; small cardinalities are kept as an
    explicit list of hashed values and are exact barring hash collisions."""
    lines = coverage_lines.where(F.col("State").isNotNull())
    g = lines.groupBy("State").agg(F.count(F.lit(1)).alias("Lines"),
                                   F.hll_sketch_agg("VIN", lg_config_k).alias("sk"))
    return g.select("State", "Lines", F.hll_sketch_estimate("sk").alias("Vins"))


def related_claim_clusters(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Claims linked through shared VINs, directly or in a chain.

    One row per claim that has a usable VIN: ``ClusterID`` is the least
    ClaimID of its cluster and ``ClusterSize`` the number of claims in it."""
    edges = (vehicles.where(F.col("VIN").isNotNull() & (F.col("VIN") != F.lit("UNKNOWN")))
             .join(claims.select("ClaimID"), "ClaimID", "left_semi")
             .select("ClaimID", "VIN").dropDuplicates())
    labels = bipartite_components(edges, "ClaimID", "VIN")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ClusterSize"))
    return labels.join(sizes, "label").select(
        "ClaimID", F.col("label").alias("ClusterID"), "ClusterSize")


def claim_letter_readiness(claims: DataFrame, vehicles: DataFrame,
                           coverage_lines: DataFrame) -> DataFrame:
    """Per claim: can its letters be printed with every field filled?

    ``Vehicles`` = vehicle rows, ``CoveredVehicles`` = those matching a
    coverage group, ``BlankAmounts`` = printed amounts (five per letter row)
    that would print empty.  ``Ready`` is true when the claim has a policy
    number, insured name and loss date, at least one vehicle, every vehicle
    covered and no blank amount."""
    base = letter_base(claims, vehicles, coverage_lines)
    blanks = sum(F.col(a).isNull().cast("int") for a in AMOUNTS)
    g = base.groupBy("ClaimID", "ClaimNumber", "PolicyNumber", "InsuredName", "LossDate").agg(
        F.count(F.when(F.col(VEHICLE_ROW), F.lit(1))).alias("Vehicles"),
        F.count(F.when(F.col(VEHICLE_ROW) & F.col(MATCHED), F.lit(1))).alias("CoveredVehicles"),
        F.sum(blanks).cast("long").alias("BlankAmounts"))
    ready = (~blank("PolicyNumber") & ~blank("InsuredName") & F.col("LossDate").isNotNull()
             & (F.col("Vehicles") > 0) & (F.col("CoveredVehicles") == F.col("Vehicles"))
             & (F.col("BlankAmounts") == 0))
    return g.select("ClaimID", "ClaimNumber", "Vehicles", "CoveredVehicles", "BlankAmounts",
                    ready.alias("Ready"))


def acknowledgment_deadlines(claims: DataFrame, requests: DataFrame, days: int = 15) -> DataFrame:
    """Whether each claim's acknowledgment was requested within ``days`` times 24 hours.

    ``Outcome`` is ``on_time`` or ``late`` by the first request; without any it is ``overdue`` if
    the request table reaches past the deadline, else ``open``.  How far that table reaches is a
    scalar subquery, one value that every row is compared with."""
    first = requests.where(F.col("LetterType") == F.lit(ACKNOWLEDGMENT)).groupBy("ClaimNumber").agg(
        F.min("RequestedAt").alias("FirstRequest"))
    reached = requests.select(F.max("RequestedAt")).scalar()
    outcome = (F.when(F.col("FirstRequest") <= F.col("Deadline"), "on_time")
               .when(F.col("FirstRequest").isNotNull(), "late")
               .when(reached > F.col("Deadline"), "overdue").otherwise("open"))
    due = claims.withColumn("Deadline", F.col("ReportedAt") + F.make_dt_interval(hours=F.lit(24 * days)))
    return due.join(first, "ClaimNumber", "left").select(
        "ClaimID", "ClaimNumber", "ReportedAt", "Deadline", "FirstRequest", outcome.alias("Outcome"))

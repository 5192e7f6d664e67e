"""Everything known about a claim in one record, stored so that one claim is found quickly.

Each list is gathered on its own, so none can multiply another, and joined to the claims as
one value.  The stored records are dealt into parts by claim number; a lookup reads one part.
The last join already deals them so, and coverage sentences are written out after it, so whole
records are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterflow.functions.text import vehicle_label
from letterflow.functions.wording import state_wording
from letterflow.plans.datasets import AMOUNTS
from letterflow.plans.loss_coverage import attach_coverage_at_loss
from letterflow.sources.tables import CLAIMS

VEHICLE_FIELDS = ["VIN", "Vehicle", "Status", "State", *AMOUNTS, "CoverageDescription"]
ADJUSTER_FIELDS = ["AssignedAt", "AdjusterName", "AdjusterContact"]
REQUEST_FIELDS = ["RequestedAt", "RequestID", "LetterType"]
FILE_COLUMNS = [*CLAIMS.names, "Vehicles", "Adjusters", "Requests"]
#: Claims in one part of the stored records, some 100 MB.
PART_CLAIMS = 250_000


def _gathered(entry: Column | str) -> Column:
    return F.sort_array(F.collect_list(entry))


def parts_for(n_claims: int) -> int:
    """How many parts the records of so many claims are stored in."""
    return n_claims // PART_CLAIMS + 1


def _described(vehicle: Column) -> Column:
    """A vehicle's entry with the coverage sentence, which follows from its other fields."""
    known = [vehicle[c].alias(c) for c in VEHICLE_FIELDS[:-1]]
    return F.struct(*known, state_wording(vehicle["State"], column=lambda c: vehicle[c]).alias(VEHICLE_FIELDS[-1]))


def claim_files(claims: DataFrame, vehicles: DataFrame, coverage_terms: DataFrame, claim_adjusters: DataFrame,
                requests: DataFrame, parts: int) -> DataFrame:
    """One record per claim with its vehicles and their coverage on the loss date, its adjusters
    and its letter requests.

    Lists are sorted by their fields, missing values first, and empty where there is nothing;
    repeated rows repeat.  Adjusters and requests belong to a claim if they name it exactly.  The
    records come in ``parts`` partitions by claim number, as :func:`write_claim_files` stores them."""
    named = claims.select("ClaimID", "PolicyNumber", "LossDate").join(
        vehicles.select("ClaimID", "VIN", vehicle_label().alias("Vehicle")), "ClaimID")
    covered = attach_coverage_at_loss(named, coverage_terms, ["ClaimID", "Vehicle"])
    vehicle_lists = covered.groupBy("ClaimID").agg(_gathered(F.struct(*VEHICLE_FIELDS[:-1])).alias("Vehicles"))
    # Both lists hang on the claim number, so they are gathered in one pass.
    notes = claim_adjusters.select("ClaimNumber", F.struct(*ADJUSTER_FIELDS).alias("adjuster")).unionByName(
        requests.select("ClaimNumber", F.struct(*REQUEST_FIELDS).alias("request")), allowMissingColumns=True)
    note_lists = notes.where("ClaimNumber is not null").repartition(parts, "ClaimNumber").groupBy("ClaimNumber").agg(
        _gathered("adjuster").alias("Adjusters"), _gathered("request").alias("Requests"))
    files = claims.join(vehicle_lists, "ClaimID", "left").repartition(parts, "ClaimNumber").join(
        note_lists, "ClaimNumber", "left").withColumn("Vehicles", F.transform("Vehicles", _described))
    return files.select(*CLAIMS.names, *[F.coalesce(c, F.array()).alias(c) for c in FILE_COLUMNS[len(CLAIMS):]])


def _part(number: Column, parts: Column) -> Column:
    """The partition that ``repartition`` gives a claim number."""
    return F.pmod(F.hash(number).cast("long"), parts)


def write_claim_files(files: DataFrame, path: str, n_claims: int) -> None:
    """Store records in a new folder; ``n_claims``, their number, decides how many parts it gets.

    Records partitioned as :func:`claim_files` returns them give one file for each part, others
    several."""
    parts = parts_for(n_claims)
    (files.withColumn("parts", F.lit(parts).cast("long")).withColumn("part", _part(F.col("ClaimNumber"), F.col("parts")))
        .sortWithinPartitions("part", "ClaimNumber")
        .write.mode("errorifexists").partitionBy("parts", "part").parquet(path))


def find_claim(spark: SparkSession, path: str, number: str) -> DataFrame:
    """The stored record of one claim number; only the part that can hold it is read."""
    stored = spark.read.parquet(path)
    return stored.where((F.col("part") == _part(F.lit(number), F.col("parts"))) & (F.col("ClaimNumber") == number)) \
        .select(*FILE_COLUMNS)

"""Finished letters: one document per request, and requests recovered from typing errors.

A document holds every page that its request gets, whatever the letter type, with the coverage
in force on the loss date.  Claims are described once, however many requests name them, and
equal pages fold together before they reach the request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterflow.functions.text import comparable
from letterflow.functions.wording import DEFAULT_DENIAL_REASON
from letterflow.operators.joins import left_join_spread_nulls
from letterflow.operators.rules import first_failure
from letterflow.plans.datasets import AMOUNTS, claim_vehicle_rows
from letterflow.plans.letters import (LETTER_TYPES, RENDER_COLUMNS, RESERVATION, letter_columns, lookup, render,
                                      reservation_letters)
from letterflow.plans.loss_coverage import attach_coverage_at_loss
from letterflow.plans.validation import checked_requests, request_rules

PAGE_BREAK = "\f"
DOCUMENT_SCHEMA = "RequestID bigint, ClaimNumber string, LetterType string, Pages bigint, Document string"


def _claim_pages(requests: DataFrame, claims: DataFrame, vehicles: DataFrame, coverage_terms: DataFrame,
                 templates: DataFrame, reason: str) -> DataFrame:
    """Acknowledgment and denial pages, one per request and differing vehicle row of its claim."""
    asked = requests.where(F.col("LetterType").isin(*LETTER_TYPES)).select("RequestID", "ClaimNumber", "LetterType")
    named = claims.join(asked.select("ClaimNumber").distinct(), "ClaimNumber", "left_semi")
    rows = attach_coverage_at_loss(claim_vehicle_rows(named, vehicles), coverage_terms, ["ClaimID", "Vehicle"])
    rows = rows.select("ClaimNumber", "PolicyNumber", "InsuredName", "LossDate", "Vehicle", *AMOUNTS,
                       "CoverageDescription").distinct()
    printed = letter_columns({"Status": F.lit("ok"), "DenialReason": F.lit(reason)})
    rows = asked.join(rows, "ClaimNumber").withColumn("Status", F.lit("ok"))
    return render(rows.select(*[value.alias(name) for name, value in printed.items()]), templates)


def _reservation_pages(requests: DataFrame, claims: DataFrame, claim_adjusters: DataFrame,
                       templates: DataFrame) -> DataFrame:
    """The letters on reservations of rights, in the form of rendered letters."""
    return reservation_letters(requests, claims, claim_adjusters, templates) \
        .withColumn("Vehicle", F.lit(None).cast("string")).select(*RENDER_COLUMNS)


def letter_documents(requests: DataFrame, claims: DataFrame, vehicles: DataFrame, coverage_terms: DataFrame,
                     claim_adjusters: DataFrame, templates: DataFrame,
                     reason: str = DEFAULT_DENIAL_REASON) -> DataFrame:
    """One document for every request that names a known claim and a letter type with a template.

    Its pages stand in binary order with a form feed between them; equal ones appear once."""
    pages = _claim_pages(requests, claims, vehicles, coverage_terms, templates, reason) \
        .unionByName(_reservation_pages(requests, claims, claim_adjusters, templates)).where("LetterText is not null")
    texts = F.sort_array(F.collect_set("LetterText"))
    return pages.groupBy("RequestID", "ClaimNumber", "LetterType").agg(texts.alias("texts")).select(
        "RequestID", "ClaimNumber", "LetterType", F.size("texts").cast("long").alias("Pages"),
        F.array_join("texts", PAGE_BREAK).alias("Document"))


def _alike(values: DataFrame, name: str, into: str) -> DataFrame:
    """For each text as :func:`comparable` gives it, the one value it can stand for; none if
    several differ only in case and outer white space."""
    only = F.when(F.min(name).eqNullSafe(F.max(name)), F.min(name))
    return values.select(name, comparable(name).alias("__alike")).where("__alike is not null") \
        .groupBy("__alike").agg(only.alias(into))


def corrected_requests(requests: DataFrame, claims: DataFrame, templates: DataFrame) -> DataFrame:
    """Rejected requests with ``Reason``, and the claim number and letter type they must mean.

    ``RightClaim`` and ``RightType`` are the values as typed where those exist, else the only ones
    that differ in nothing but case and outer white space, else NULL."""
    rejected = checked_requests(requests, claims, templates) \
        .withColumn("Reason", first_failure(request_rules())).where("Reason is not null")
    for typed, known, flag, right in (("ClaimNumber", claims, "__claim_known", "RightClaim"),
                                      ("LetterType", templates, "__type_known", "RightType")):
        exact = F.coalesce(flag, F.lit(False))
        rejected = left_join_spread_nulls(
            rejected.withColumn("__alike", comparable(typed)), _alike(known, typed, "__only"), ["__alike"],
            spread_by=["RequestID"], unmatchable=exact)
        rejected = rejected.withColumn(right, F.when(exact, F.col(typed)).otherwise(F.col("__only"))).drop("__alike", "__only")
    return rejected.select("RequestID", "ClaimNumber", "LetterType", "Reason", "RightClaim", "RightType")


def recovered_letters(corrected: DataFrame, claims: DataFrame, vehicles: DataFrame, coverage_lines: DataFrame,
                      claim_adjusters: DataFrame, templates: DataFrame) -> DataFrame:
    """The letters of rejected requests, made from the claim and letter type they mean."""
    meant = corrected.where("RightClaim is not null and RightType is not null").select(
        "RequestID", F.col("RightClaim").alias("ClaimNumber"), F.col("RightType").alias("LetterType"))
    plain = lookup(meant.where(F.col("LetterType") != RESERVATION), claims, vehicles, coverage_lines, restrict_coverage=True)
    return render(plain, templates).unionByName(_reservation_pages(meant, claims, claim_adjusters, templates)) \
        .where("LetterText is not null")


def recovery_report(corrected: DataFrame, letters: DataFrame) -> DataFrame:
    """Each rejected request with its number of ``Letters``, and ``StillOpen``, its reason if it got none."""
    made = letters.groupBy("RequestID").agg(F.count(F.lit(1)).alias("Letters"))
    return corrected.join(made, "RequestID", "left").fillna(0, ["Letters"]) \
        .withColumn("StillOpen", F.when(F.col("Letters") == 0, F.col("Reason")))

"""Validation rules: first failing rule wins, split written in one pass."""

import datetime as d

import pytest

from letterflow.operators.rules import write_split
from letterflow.plans import validation
from letterflow.sources.tables import (CLAIMS, COVERAGE_LINES, LETTER_REQUESTS,
                                       LETTER_TEMPLATES, SchemaMismatchError, VEHICLES,
                                       check_schema)

TS = d.datetime(2024, 3, 1, 12)
GOOD_VIN = "1HGCM82633A004352"


def reasons(df, key):
    return {r[key]: r.Reason for r in df.collect()}


def test_claim_rules_in_order(spark, work_dir):
    # Made-up claims, one per rule.
    rows = [(1, "A", "P", d.date(2024, 1, 1), "N", TS), (2, "B", " \t", None, None, TS),
            (3, "C", "P", None, "N", TS), (4, "D", "P", d.date(1949, 12, 31), "N", TS),
            (5, "E", "P", d.date(2024, 3, 2), "N", TS), (6, "F", "P", d.date(2024, 3, 1), "  ", TS),
            (7, "G", "P", d.date(1950, 1, 1), "Ünïcode Trust " * 20, TS)]
    v = validation.validate_claims(spark.createDataFrame(rows, CLAIMS))
    assert reasons(v, "ClaimID") == {1: None, 2: "missing_policy", 3: "missing_loss_date",
                                     4: "bad_loss_date", 5: "bad_loss_date",
                                     6: "missing_insured", 7: None}
    accepted, quarantined = write_split(v, f"{work_dir}/split")
    assert spark.read.parquet(accepted).count() == 2
    assert spark.read.parquet(quarantined).count() == 5


def test_vehicle_rules_in_order(spark):
    claims = spark.createDataFrame([(1, "A", "P", None, "N", TS)], CLAIMS)
    rows = [(1, GOOD_VIN, 2020, "M", "X"), (2, GOOD_VIN, 2020, "M", "X"),
            (1, None, 2020, "M", "X"), (1, "unknown", 2020, "M", "X"),
            (1, GOOD_VIN.lower(), 2020, "M", "X"), (1, GOOD_VIN + " ", 2020, "M", "X"),
            (1, "1HGCM82633A00435I", 2020, "M", "X"), (1, GOOD_VIN, None, "M", "X"),
            (1, GOOD_VIN, 0, "M", "X"), (1, GOOD_VIN, 2100, "M", "X")]
    v = validation.validate_vehicles(spark.createDataFrame(rows, VEHICLES), claims).collect()
    assert sorted(r.Reason or "ok" for r in v) == sorted(
        ["ok", "unknown_claim", "missing_vin", "missing_vin", "bad_vin", "bad_vin", "bad_vin",
         "bad_year", "bad_year", "ok"])


def test_coverage_rules_in_order(spark):
    rows = [("P", "V", "BI", 1, 2, None, None, "CA"), (None, "V", "xx", None, None, None, None, None),
            ("P", "V", "bi", None, None, None, None, "CA"), ("P", "V", "BI", None, None, None, None, None),
            ("P", "V", "BI", None, None, None, None, "ca"), ("P", "V", "BI", None, None, None, None, "TX "),
            ("P", "V", "COMP", None, None, None, -1, "TX"), ("P", "V", "MED", 5, None, None, None, "TX")]
    v = validation.validate_coverage_lines(spark.createDataFrame(rows, COVERAGE_LINES)).collect()
    assert [r.Reason for r in v] == [None, "missing_key", "unknown_type", "missing_state",
                                     "bad_state", "bad_state", "negative_amount", None]


def test_request_rules_in_order(spark):
    claims = spark.createDataFrame([(1, "CLM-1", "P", None, "N", TS)], CLAIMS)
    templates = spark.createDataFrame([("denial", "t")], LETTER_TEMPLATES)
    rows = [(1, "CLM-1", "denial", TS), (2, " ", "denial", TS), (3, None, None, TS),
            (4, "CLM-1", None, TS), (5, "CLM-1", "Denial", TS), (6, "CLM-1\t", "denial", TS)]
    v = validation.validate_letter_requests(spark.createDataFrame(rows, LETTER_REQUESTS),
                                            claims, templates)
    assert reasons(v, "RequestID") == {1: None, 2: "missing_claim_number",
                                       3: "missing_claim_number", 4: "missing_letter_type",
                                       5: "unknown_letter_type", 6: "unknown_claim"}


def test_schema_mismatch_is_reported():
    from pyspark.sql import types as T
    wrong = T.StructType([T.StructField("ClaimID", T.StringType())])
    with pytest.raises(SchemaMismatchError):
        check_schema(wrong, CLAIMS, "claims")


def test_validation_job_fails_on_changed_schema(spark, work_dir):
    from letterflow import jobs
    # Made-up claims extract whose ClaimID arrives as text.
    spark.createDataFrame([("1", "CLM-1", "P", None, "N", None)],
                          "ClaimID string, ClaimNumber string, PolicyNumber string, "
                          "LossDate date, InsuredName string, ReportedAt timestamp_ntz") \
        .write.parquet(f"{work_dir}/claims.parquet")
    with pytest.raises(SchemaMismatchError):
        jobs.claims_validation(spark, work_dir)

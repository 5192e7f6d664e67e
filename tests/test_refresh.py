"""Guarded refresh and positional append against catalog tables."""

import datetime as d
import uuid

import pytest
from pyspark.sql import types as T

from letterflow import jobs

from .conftest import SMALL

TARGET_DDL = "ClaimNumber STRING, PolicyNumber STRING, LossDate DATE, InsuredName STRING"
# Rows the target holds before each scenario; made up for the tests.
OLD_ROWS = "('OLD-1', 'P', DATE'2020-01-01', 'A'), ('OLD-2', NULL, NULL, 'B'), ('OLD-3', 'P', NULL, NULL)"


def extract(spark, rows):
    return spark.createDataFrame(rows, "Number string, PolicyNumber string, LossDate date, "
                                       "InsuredName string")


TWO = [("CLM-1", "P1", None, "X"), ("CLM-2", None, None, None)]


def test_any_limit_returns_distinct_unchanged_claims(spark):
    from letterflow import jobs
    from .conftest import SMALL
    from .helpers import duck
    got = [tuple(r) for r in jobs.claim_extract_any_limit(spark, SMALL).collect()]
    all_rows = set(duck(SMALL).execute(
        "SELECT ClaimNumber, PolicyNumber, LossDate, InsuredName FROM claims").fetchall())
    assert len(got) == min(100, len(all_rows)) == len(set(got))
    assert set(got) <= all_rows
    few = jobs.claim_extract_any_limit(spark, SMALL, n=5000).count()
    assert few == len(all_rows)


LIMITS = T.StructType([
    T.StructField("Number", T.VarcharType(20), nullable=False), T.StructField("PolicyNumber", T.VarcharType(20)),
    T.StructField("LossDate", T.DateType(), nullable=False), T.StructField("InsuredName", T.VarcharType(100))])

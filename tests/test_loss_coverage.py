"""Coverage in force on the loss date, and the letters that state other coverage."""

import datetime as d
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from letterflow import jobs
from letterflow.plans import loss_coverage
from letterflow.sources.tables import CLAIMS, COVERAGE_TERMS, VEHICLES, read_table

from .conftest import ODD, SMALL
from .expected import at_loss, coverage_on, letters
from .helpers import assert_same_rows


def table(spark, tables_dir, name):
    return [tuple(r) for r in read_table(spark, tables_dir, name).collect()]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_coverage_at_loss_matches_a_plain_calculation(spark, tables_dir):
    tables = [table(spark, tables_dir, name) for name in ("claims", "vehicles", "coverage_terms")]
    assert_same_rows(jobs.coverage_at_loss(spark, tables_dir).collect(), at_loss(*tables))


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_letter_corrections_match_a_plain_calculation(spark, tables_dir):
    tables = [table(spark, tables_dir, name) for name in (
        "letter_requests", "letter_templates", "claims", "vehicles", "coverage_lines", "coverage_terms")]
    expected = [r for r in letters(tables[0], dict(tables[1]), *tables[2:])
                if r[4] in ("in_force", "not_in_force") and r[5] != r[6]]
    assert expected
    assert_same_rows(jobs.letter_corrections(spark, tables_dir).collect(), expected)


def test_every_status_and_the_edges_of_a_term(spark):
    # Made-up lines: one term from 10 January up to, but without, 20 January.
    day = lambda n: d.date(2024, 1, n)
    line = ("P", "V", "BI", 10, 20, None, None, "TX", day(10), day(20))
    ended = ("P", "W", "BI", 1, 2, None, None, "CA", None, day(5))
    claims = [(i, f"C{i}", "P", loss, "N", None) for i, loss in enumerate(
        [day(9), day(10), day(19), day(20), None])] + [(9, "C9", None, day(10), "N", None)]
    frames = (spark.createDataFrame(claims, CLAIMS),
              spark.createDataFrame([(c[0], v, 2020, "M", "X") for c in claims for v in ("V", "W", "Z")], VEHICLES),
              spark.createDataFrame([line, line, ended], COVERAGE_TERMS))
    found = {(r.ClaimNumber, r.VIN): (r.Status, r.BI_PerPerson, r.State)
             for r in loss_coverage.coverage_at_loss(*frames).collect()}
    lapsed = ("not_in_force", None, None)
    assert [found[f"C{i}", "V"] for i in range(5)] == [
        lapsed, ("in_force", 10, "TX"), ("in_force", 10, "TX"), lapsed, ("no_loss_date", None, None)]
    assert found["C0", "W"] == lapsed and found["C4", "W"][0] == "no_loss_date"
    assert {found[c[1], "Z"][0] for c in claims} | {found["C9", "V"][0]} == {"no_lines"}


def test_a_hot_policy_vehicle_multiplies_nothing(spark):
    # Made-up: one policy vehicle with 3,000 lines on 3,000 claims.
    claims = spark.range(3000).select(
        F.col("id").alias("ClaimID"), F.format_string("C%d", "id").alias("ClaimNumber"), F.lit("P").alias("PolicyNumber"),
        F.expr("date_add(date'2024-01-01', cast(id % 300 as int))").alias("LossDate"), F.lit("N").alias("InsuredName"))
    vehicles = claims.select("ClaimID", F.lit("V").alias("VIN"), F.lit(2020).alias("Year"), F.lit("M").alias("Make"),
                             F.lit("X").alias("Model"))
    terms = spark.range(3000).select(
        F.lit("P").alias("PolicyNumber"), F.lit("V").alias("VIN"), F.lit("BI").alias("CoverageType"), F.col("id").alias("Limit1"),
        F.col("id").alias("Limit2"), F.lit(None).cast("long").alias("Limit3"), F.lit(None).cast("long").alias("Deductible"),
        F.lit("TX").alias("State"), F.expr("date_add(date'2024-01-01', cast(id % 300 as int))").alias("EffectiveDate"),
        F.lit(None).cast("date").alias("ExpiryDate"))
    found = loss_coverage.coverage_at_loss(claims, vehicles, terms)
    assert found.count() == 3000
    assert found.where("BI_PerPerson = 2700 + datediff(LossDate, date'2024-01-01')").count() == 3000


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_timeline_gives_the_coverage_of_every_day(spark, tables_dir):
    groups, expected = defaultdict(list), []
    for line in table(spark, tables_dir, "coverage_terms"):
        groups[line[:2]].append(line)
    first, last = d.date(1, 1, 1), d.date(9999, 12, 31)
    for key, lines in groups.items():
        days, held = sorted({x[8] or first for x in lines} | {x[9] or last for x in lines}), []
        for day, after in zip(days, days[1:]):
            status, amounts, state = coverage_on(day, lines)
            if status == "in_force" and held and held[-1][1] == day and held[-1][2] == (state, *amounts):
                held[-1][1] = after
            elif status == "in_force":
                held.append([day, after, (state, *amounts)])
        expected += [(*key, None if a == first else a, None if b == last else b, *values) for a, b, values in held]
    assert_same_rows(jobs.coverage_timeline(spark, tables_dir).collect(), expected)

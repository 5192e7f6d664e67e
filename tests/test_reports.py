"""Reports: boundaries, laws and approximate statistics against exact ones."""

import datetime as d
import math


from letterflow.plans import reports
from letterflow.sources.tables import CLAIMS, COVERAGE_LINES

from .conftest import MEDIUM
from .helpers import duck

LOSS = d.date(2024, 1, 1)


def claims_df(spark, rows):
    return spark.createDataFrame(rows, CLAIMS)


def test_late_boundary_is_strictly_after_180_days(spark):
    at = d.datetime(2024, 6, 29)  # exactly 180 days after midnight of the loss day
    rows = [(1, "A", "P", LOSS, "N", at), (2, "B", "P", LOSS, "N", at + d.timedelta(microseconds=1)),
            (3, "C", "P", None, "N", at)]
    got = reports.claims_by_loss_month(claims_df(spark, rows)).collect()
    assert {(r.Month, r.Claims, r.Late) for r in got} == {(LOSS, 2, 1), (None, 1, 0)}
    late = reports.late_reported_claims(claims_df(spark, rows)).collect()
    assert [(r.ClaimID, r.LagDays) for r in late] == [(2, 180)]


def test_name_key_laws(spark):
    # Made-up names: case, padding, inner spacing and composed/decomposed accents.
    rows = [(1, "A", "P1", LOSS, "  Zoë   Quist ", None), (2, "B", "P2", LOSS, "ZOË QUIST", None),
            (3, "C", None, None, "Zoë quist", None), (4, "D", "P1", LOSS, "   ", None),
            (5, "E", "P1", LOSS, None, None)]
    got = reports.insured_claim_history(claims_df(spark, rows)).collect()
    assert [(r.NameKey, r.Claims, r.Policies, r.FirstLoss) for r in got] == \
        [("zoë quist", 3, 2, LOSS)]


def test_top_policies_ties_by_policy_number(spark):
    rows = [(i, f"C{i}", p, None, "N", None)
            for i, p in enumerate(["B", "A", "B", "A", "C", None, None, None])]
    got = reports.top_policies_by_claims(claims_df(spark, rows), k=2).collect()
    assert [(r.Rank, r.PolicyNumber, r.Claims) for r in got] == [(1, "A", 2), (2, "B", 2)]


def test_quantiles_within_one_percent_of_rank(spark):
    cov = spark.read.schema(COVERAGE_LINES).parquet(f"{MEDIUM}/coverage_lines.parquet")
    got = {r.CoverageType: r for r in reports.coverage_amount_quantiles(cov).collect()}
    con = duck(MEDIUM)
    for code, col in [("BI", "Limit1"), ("PD", "Limit3"), ("COMP", "Deductible"),
                      ("COLL", "Deductible")]:
        values = sorted(v for (v,) in con.execute(
            f"SELECT {col} FROM coverage_lines WHERE CoverageType = '{code}' "
            f"AND {col} IS NOT NULL").fetchall())
        n = len(values)
        assert got[code].N == n
        for q, v in [(0.5, got[code].P50), (0.9, got[code].P90), (0.99, got[code].P99)]:
            exact = math.ceil(q * n)
            lo, hi = max(1, exact - math.floor(0.01 * n)), min(n, exact + math.floor(0.01 * n))
            assert v in values[lo - 1:hi], (code, q)


def test_distinct_vins_within_five_percent(spark):
    cov = spark.read.schema(COVERAGE_LINES).parquet(f"{MEDIUM}/coverage_lines.parquet")
    got = {r.State: (r.Lines, r.Vins) for r in reports.distinct_vins_per_state(cov).collect()}
    exact = {s: (n, v) for s, n, v in duck(MEDIUM).execute(
        "SELECT State, count(*), count(DISTINCT VIN) FROM coverage_lines "
        "WHERE State IS NOT NULL GROUP BY State").fetchall()}
    assert got.keys() == exact.keys()
    for s, (n, v) in exact.items():
        assert got[s][0] == n
        if v <= 100:
            assert got[s][1] == v
        else:
            assert abs(got[s][1] - v) <= 0.05 * v


def test_coverage_gaps_and_conflicts(spark):
    rows = [("P", "V", "BI", 1, 2, None, None, "CA"), ("P", "V", "BI", 1, None, None, None, "CA"),
            ("P", "V", "bi", 9, 9, None, None, "TX"), ("P", "V", "PD", None, None, 5, None, None),
            ("Q", "W", "BI", 1, 2, None, None, "CA"), ("Q", "W", "BI", 1, 2, None, None, "CA"),
            ("Q", "W", "PD", None, None, 1, None, "CA"), ("Q", "W", "COMP", None, None, None, 1, "CA"),
            ("Q", "W", "COLL", None, None, None, None, "CA")]
    cov = spark.createDataFrame(rows, COVERAGE_LINES)
    gaps = {(r.PolicyNumber, r.VIN): r.Missing for r in reports.coverage_gaps(cov).collect()}
    assert gaps == {("P", "V"): ["COMP", "COLL"]}
    conflicts = [tuple(r) for r in reports.coverage_conflicts(cov).collect()]
    assert conflicts == [("P", "V", 2, 2)]
    dups = [(r.PolicyNumber, r.Copies) for r in reports.duplicate_coverage_lines(cov).collect()]
    assert dups == [("Q", 2)]


def test_amount_stats_mean_is_exact(spark):
    big = 2_000_000_000
    rows = [("TX", "V", "BI", big, None, None, None, "TX")] * 3 + \
           [("TX", "V", "BI", 1, None, None, None, "TX"), ("TX", "V", "BI", None, None, None, None, "TX")]
    cov = spark.createDataFrame(rows, COVERAGE_LINES)
    r = reports.coverage_amount_stats(cov).first()
    assert (r.Lines, r.Amounts, r.MinAmount, r.MaxAmount) == (5, 4, 1, big)
    assert abs(r.MeanAmount - (3 * big + 1) / 4) <= 1e-9 * r.MeanAmount

"""Letter datasets over hand-written rows: exact strings, every branch."""

from pyspark.sql import functions as F

from letterflow.plans import datasets

from .fixtures import CLAIM_ROWS, EXPECTED, REASON, frames


def test_acknowledgment_rows(spark):
    claims, vehicles, coverage = frames(spark)
    got = datasets.acknowledgment_dataset(claims, vehicles, coverage).collect()
    assert sorted((r.ClaimNumber, r.Vehicle, tuple(r[5:])) for r in got) == \
        sorted((c, v, a) for c, v, a, _ in EXPECTED)


def test_denial_rows(spark):
    claims, vehicles, coverage = frames(spark)
    got = datasets.denial_dataset(claims, vehicles, coverage).collect()
    assert sorted((r.ClaimNumber, r.Vehicle, r.CoverageDescription) for r in got) == \
        sorted((c, v, w) for c, v, _, w in EXPECTED)
    assert {r.DenialReason for r in got} == {REASON}


def test_claim_fields_are_the_claims_own(spark):
    claims, vehicles, coverage = frames(spark)
    got = datasets.denial_dataset(claims, vehicles, coverage).collect()
    own = {c[1]: (c[2], c[4], c[3]) for c in CLAIM_ROWS}
    for r in got:
        assert (r.PolicyNumber, r.InsuredName, r.LossDate) == own[r.ClaimNumber]


def test_lenient_state_takes_california_wording(spark):
    claims, vehicles, coverage = frames(spark)
    got = {r.ClaimNumber: r.CoverageDescription for r in
           datasets.denial_dataset(claims, vehicles, coverage, lenient=True)
           .where(F.col("ClaimNumber") == "CLM-8").collect()}
    assert got["CLM-8"] == ("Bodily injury liability of $10000 per person / $20000 per accident, "
                            "property damage liability of $")


def test_lenient_matches_case_and_trailing_spaces_only(spark):
    claims, vehicles, coverage = frames(spark)
    # Made-up variants of stored keys and codes.
    extra = spark.createDataFrame(
        [("p9 ", "v10", "bi ", 1, 2, None, None, "tx"),
         (" P9", "V10", "PD", None, None, 7, None, "TX")], coverage.schema)
    claims = claims.unionByName(spark.createDataFrame(
        [(10, "CLM-10", "P9", None, None, None)], claims.schema))
    vehicles = vehicles.unionByName(spark.createDataFrame(
        [(10, "V10", 2000, "X", "Y")], vehicles.schema))
    row = datasets.acknowledgment_dataset(claims, vehicles, coverage.unionByName(extra),
                                          lenient=True) \
        .where(F.col("ClaimNumber") == "CLM-10").collect()
    # 'p9 ' matches P9; ' P9' keeps its leading space and does not.
    assert [tuple(r[5:]) for r in row] == [(1, 2, None, None, None)]


def test_row_count_is_vehicles_plus_claims_without_vehicle(spark):
    claims, vehicles, coverage = frames(spark)
    n = datasets.acknowledgment_dataset(claims, vehicles, coverage).count()
    assert n == 9 + 1  # nine vehicle rows on known claims, one claim without vehicle

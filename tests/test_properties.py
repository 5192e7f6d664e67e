"""Invariants of the letter datasets over random small tables (made-up rows
with NULLs, case and space variants, repeats and unknown codes)."""

import datetime as d

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from letterflow.plans import datasets
from letterflow.sources.tables import CLAIMS, COVERAGE_LINES, VEHICLES

from .expected import denials
from .helpers import assert_same_rows

POLICIES = st.sampled_from(["P1", "P2", "p1", "P1 ", None])
VINS = st.sampled_from(["V1", "V2", "v1", "V1 ", None])
AMOUNT = st.one_of(st.none(), st.integers(0, 10**9))

claim_rows = st.lists(st.tuples(st.integers(1, 6), POLICIES), min_size=1, max_size=8,
                      unique_by=lambda r: r[0])
vehicle_rows = st.lists(st.tuples(st.integers(1, 8), VINS, st.one_of(st.none(), st.integers(0, 2030)),
                                  st.sampled_from(["Acme", None]), st.sampled_from(["X", None])),
                        max_size=10)
line_rows = st.lists(st.tuples(POLICIES, VINS, st.sampled_from(["BI", "PD", "COMP", "COLL", "UM", "bi", None]),
                               AMOUNT, AMOUNT, AMOUNT, AMOUNT,
                               st.sampled_from(["CA", "TX", "NY", "ca", "TX ", None])), max_size=14)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(claim_rows, vehicle_rows, line_rows)
def test_denial_invariants(spark, c_rows, v_rows, l_rows):
    claims = [(cid, f"C{cid}", pol, d.date(2024, 1, 1), "N", None) for cid, pol in c_rows]
    cdf = spark.createDataFrame(claims, CLAIMS)
    vdf = spark.createDataFrame(v_rows, VEHICLES)
    ldf = spark.createDataFrame(l_rows, COVERAGE_LINES)
    out = datasets.denial_dataset(cdf, vdf, ldf).collect()

    per_claim = {cid: sum(1 for v in v_rows if v[0] == cid) for cid, _ in c_rows}
    assert len(out) == sum(max(1, n) for n in per_claim.values())
    assert all(r.CoverageDescription is not None for r in out)

    pivot = datasets.coverage_pivot(ldf)
    assert pivot.count() == pivot.select("PolicyNumber", "VIN").distinct().count()

    shuffled = datasets.denial_dataset(cdf.repartition(3), vdf.repartition(5),
                                       ldf.repartition(2)).collect()
    assert_same_rows(shuffled, out)

    assert_same_rows(out, denials(claims, v_rows, l_rows))
    lenient = datasets.denial_dataset(cdf, vdf, ldf, lenient=True).collect()
    assert_same_rows(lenient, denials(claims, v_rows, l_rows, lenient=True))

"""Hot keys: one claim, one policy vehicle and NULL keys holding a third of
the rows give the same results as a plain calculation, and the pivot pre-aggregates."""

import datetime as d
from collections import defaultdict

from letterflow.plans import datasets, letters
from letterflow.sources.tables import CLAIMS, COVERAGE_LINES, LETTER_REQUESTS, VEHICLES

from .expected import denials, letter_rows
from .helpers import assert_same_rows

TS = d.datetime(2024, 1, 2)


def skewed(spark, n=1500):
    # Made-up tables: claim 1 carries a third of the vehicle rows, policy
    # vehicle (HOT, VHOT) a third of the coverage lines, and a third of the
    # claims have no PolicyNumber.
    claims = [(i, f"C{i}", None if i % 3 == 0 else ("HOT" if i < 50 else f"P{i % 97}"),
               d.date(2024, 1, 1), f"N{i}", TS) for i in range(1, n)]
    vehicles = [(1, "VHOT", 2020, "M", "X")] * (n // 3) + \
               [(i, f"V{i % 211}", 2019, "M", "Y") for i in range(2, n)]
    lines = [("HOT", "VHOT", ["BI", "PD", "COMP", "COLL"][i % 4], i, i + 1, i + 2, i % 500,
              ["TX", "CA"][i % 2]) for i in range(n // 3)] + \
            [(f"P{i % 97}", f"V{i % 211}", ["BI", "PD", "COMP", "COLL", "UM"][i % 5], i, 2 * i,
              3 * i, i % 7, ["CA", "TX", "NY", None][i % 4]) for i in range(2 * n)]
    requests = [(i, "C1" if i % 3 == 0 else f"C{i % n}", ["denial", "acknowledgment"][i % 2], TS)
                for i in range(n)]
    frames = {"claims": (claims, CLAIMS), "vehicles": (vehicles, VEHICLES),
              "coverage_lines": (lines, COVERAGE_LINES),
              "letter_requests": (requests, LETTER_REQUESTS)}
    dfs = {k: spark.createDataFrame(rows, schema) for k, (rows, schema) in frames.items()}
    return dfs, {k: rows for k, (rows, _) in frames.items()}


def test_hot_keys_give_exact_results(spark):
    dfs, rows = skewed(spark)
    tables = rows["claims"], rows["vehicles"], rows["coverage_lines"]
    assert_same_rows(datasets.denial_dataset(dfs["claims"], dfs["vehicles"],
                                             dfs["coverage_lines"]).collect(), denials(*tables))
    found = letters.lookup(dfs["letter_requests"], dfs["claims"], dfs["vehicles"], dfs["coverage_lines"])
    by_claim = defaultdict(list)
    for row in letter_rows(*tables):
        by_claim[row[0]].append(row)
    expected = [(i, "ok", r[4], r[6] if kind == "denial" else None, r[5][0] if kind != "denial" else None)
                for i, number, kind, _ in rows["letter_requests"] for r in by_claim[number]]
    expected += [(i, "unknown_claim", None, None, None) for i, number, _, _ in rows["letter_requests"]
                 if not by_claim[number]]
    assert_same_rows(found.select("RequestID", "Status", "Vehicle", "CoverageDescription", "BI_PerPerson").collect(),
                     expected)


def test_pivot_combines_before_its_single_shuffle(spark):
    dfs, _ = skewed(spark)
    pivot = datasets.coverage_pivot(dfs["coverage_lines"])
    plan = pivot._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert plan.count("Exchange hashpartitioning") == 1

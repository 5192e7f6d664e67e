"""Aggregations that find few rows alike get them in parts of a fixed size."""

import pytest

from letterflow.operators import dealing
from letterflow.plans.loss_coverage import coverage_timeline
from letterflow.plans.reports import coverage_conflicts
from letterflow.sources.tables import COVERAGE_TERMS


@pytest.mark.parametrize("job", [coverage_conflicts, coverage_timeline])
def test_rows_are_dealt_before_they_are_grouped(spark, monkeypatch, job):
    monkeypatch.setattr(dealing, "PART_ROWS", 10)
    rows = [("P", f"V{i % 40}", "BI", i, None, None, None, "CA", None, None) for i in range(80)]
    terms = spark.createDataFrame(rows, COVERAGE_TERMS)
    found = job(terms)
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    deepest = [line for line in plan if "Aggregate" in line or "REPARTITION_BY_NUM" in line][-1]
    assert ", 9), REPARTITION_BY_NUM" in deepest
    assert found.count() == 40

"""Large tables are cut down to the wanted keys while they are scanned."""

from pyspark.sql import functions as F

from letterflow.operators.likely import keep_likely
from letterflow.plans import datasets, letters
from letterflow.plans.datasets import coverage_groups, restrict_to_claims
from letterflow.plans.history import LetterHistory
from letterflow.plans.incremental import IncrementalAcknowledgments, IncrementalLetters
from letterflow.sources.tables import Tables

from .conftest import SMALL


def test_no_wanted_row_is_lost_and_few_others_stay(spark):
    rows = spark.range(20_000).selectExpr("id AS K", "if(id % 10 = 0, null, concat('v', id)) AS V")
    wanted = rows.where("K % 100 = 1 or K = 50")
    got = {r.K for r in keep_likely(rows, wanted, ["K", "V"]).collect()}
    assert {r.K for r in wanted.collect()} <= got
    assert len(got) < 250


def test_lines_of_other_claims_are_dropped_before_any_shuffle(spark):
    claims = spark.createDataFrame([(1, "P1")], "ClaimID long, PolicyNumber string")
    vehicles = spark.createDataFrame([(1, "V1"), (2, "V2")], "ClaimID long, VIN string")
    lines = spark.range(5000).selectExpr("concat('P', id) AS PolicyNumber", "concat('V', id) AS VIN")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent
    try:
        _, kept = restrict_to_claims(claims, vehicles, lines)
        joins = [line for line in kept._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
        assert "BroadcastHashJoin" in joins[0]
        assert [r.VIN for r in kept.collect()] == ["V1"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_first_runs_pivot_the_coverage_of_their_own_claims_only(spark, work_dir, monkeypatch):
    t, seen = Tables(spark, SMALL), []

    def counted(lines, *args, **kwargs):
        seen.append(lines.count())
        return coverage_groups(lines, *args, **kwargs)

    monkeypatch.setattr(datasets, "coverage_groups", counted)
    monkeypatch.setattr(letters, "coverage_groups", counted)
    tables = t.letter_requests, t.claims, t.vehicles, t.coverage_lines, t.letter_templates
    few = t.letter_requests.agg(F.percentile_approx("RequestID", 0.1)).first()[0]
    early = t.claims.agg(F.percentile_approx("ReportedAt", 0.1)).first()[0]
    IncrementalLetters(spark, f"{work_dir}/letters").run(*tables, until=few)
    LetterHistory(spark, f"{work_dir}/history").run(*tables, until=few)
    IncrementalAcknowledgments(spark, f"{work_dir}/claims").run(*tables[1:4], until=early)
    assert len(seen) == 3 and max(seen) < t.coverage_lines.count() / 3

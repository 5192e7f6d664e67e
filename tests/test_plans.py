"""Physical plans: no Python in the letter datasets, no cartesian products,
pruned scans, and NULL join keys spread over partitions."""

from pyspark.sql import functions as F

from letterflow import jobs
from letterflow.operators.joins import left_join_spread_nulls

from .conftest import SMALL


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_letter_datasets_stay_in_the_jvm(spark):
    for job in (jobs.acknowledgment_dataset, jobs.denial_dataset, jobs.letter_render,
                jobs.letter_request_lookup):
        plan = plan_text(job(spark, SMALL))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan, (job.__name__, node)


def test_coverage_scan_reads_only_used_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = jobs.acknowledgment_dataset(spark, SMALL)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<PolicyNumber:string,VIN:string,CoverageType:string,Limit1:bigint," \
           "Limit2:bigint,Limit3:bigint,Deductible:bigint>" in plan
    assert "ReportedAt" not in plan


def test_null_keys_spread_over_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.range(20000).select(
            F.col("id"), F.when(F.col("id") % 10 == 0, F.col("id")).alias("k"))
        right = spark.range(0, 20000, 10).select(F.col("id").alias("k"), F.lit(1).alias("x"))
        joined = left_join_spread_nulls(left, right, ["k"], spread_by=["id"])
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
        assert joined.count() == 20000
        assert joined.where("x = 1").count() == 2000
        assert max(r[1] for r in sizes) < 0.5 * 20000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_claims_are_shuffled_once_for_both_join_branches(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.claim_vehicle_rows(spark, SMALL)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "ReusedExchange" in plan or "ReusedQueryStage" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_requests_meet_the_claims_columns_in_one_join(spark):
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(name, "-1")
    try:
        df = jobs.letter_request_lookup(spark, SMALL)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("ReadSchema: struct<ClaimID:bigint,ClaimNumber:string") == 1
    finally:
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(name)

"""Command line: job listing and a job run written to a new folder."""

from letterflow import jobs
from letterflow.__main__ import main

from .conftest import SMALL


def test_run_writes_result(spark, work_dir):
    out = f"{work_dir}/gaps"
    assert main(["run", "coverage_gaps", "--tables", SMALL, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.coverage_gaps(spark, SMALL).count()


def test_refresh_into_database_tables(spark, work_dir):
    import uuid
    url = f"jdbc:derby:memory:cli{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    # Made-up target tables with one old row each.
    spark.createDataFrame([("OLD", None, None, None)],
                          "Number string, PolicyNumber string, LossDate date, InsuredName string") \
        .write.format("jdbc").option("url", url).option("dbtable", "CLAIM_X") \
        .option("driver", driver).save()
    spark.createDataFrame([("OLD", None, None, None, None, None)],
                          "ClaimNumber string, PolicyNumber string, InsuredName string, "
                          "LossDate date, CoverageDescription string, DenialReason string") \
        .write.format("jdbc").option("url", url).option("dbtable", "DENIAL_X") \
        .option("driver", driver).save()
    code = main(["refresh", "--tables", SMALL, "--state", f"{work_dir}/state",
                 "--claim-table", "CLAIM_X", "--denial-table", "DENIAL_X",
                 "--jdbc-url", url, "--jdbc-property", f"driver={driver}"])
    assert code == 0
    read = spark.read.format("jdbc").option("url", url).option("driver", driver)
    assert read.option("dbtable", "CLAIM_X").load().count() == 100
    assert read.option("dbtable", "DENIAL_X").load().count() == \
        jobs.denial_dataset(spark, SMALL).count()

"""Incremental runs end where one full run would, stopped runs included."""

from pyspark.sql import functions as F

from letterflow.plans.datasets import acknowledgment_dataset
from letterflow.plans.incremental import IncrementalAcknowledgments, IncrementalLetters
from letterflow.plans.letters import lookup, render
from letterflow.sources.tables import Tables

from .conftest import SMALL
from .helpers import assert_same_rows


def test_acknowledgments_upserted_per_run(spark, work_dir):
    t = Tables(spark, SMALL)
    inc = IncrementalAcknowledgments(spark, work_dir)
    cut1, cut2 = t.claims.agg(F.percentile_approx("ReportedAt", [0.3, 0.6])).first()[0]
    inc.run(t.claims, t.vehicles, t.coverage_lines, until=cut1)
    # A stopped run: rows written, never committed.
    acknowledgment_dataset(t.claims, t.vehicles, t.coverage_lines) \
        .withColumn("__run", F.lit(2).cast("long")).write.parquet(inc.runs.new_folder())
    inc.run(t.claims, t.vehicles, t.coverage_lines, until=cut2)
    inc.compact()
    inc.run(t.claims, t.vehicles, t.coverage_lines)
    assert inc.run(t.claims, t.vehicles, t.coverage_lines) == 0
    assert_same_rows(inc.current().collect(),
                     acknowledgment_dataset(t.claims, t.vehicles, t.coverage_lines).collect())


def test_reprocessed_claim_replaces_its_rows(spark, work_dir):
    t = Tables(spark, SMALL)
    inc = IncrementalAcknowledgments(spark, work_dir)
    inc.run(t.claims, t.vehicles, t.coverage_lines)
    inc.compact()
    # The same claim numbers arrive again with a later report time: their rows
    # are replaced, not duplicated.
    again = t.claims.withColumn("ReportedAt", F.col("ReportedAt") + F.expr("INTERVAL 3650 DAYS"))
    inc.run(again, t.vehicles, t.coverage_lines)
    assert inc.current().count() == acknowledgment_dataset(
        t.claims, t.vehicles, t.coverage_lines).count()


def test_letters_appended_once(spark, work_dir):
    t = Tables(spark, SMALL)
    inc = IncrementalLetters(spark, work_dir)
    ids = sorted(r[0] for r in t.letter_requests.select("RequestID").collect())
    inc.run(t.letter_requests, t.claims, t.vehicles, t.coverage_lines, t.letter_templates,
            until=ids[len(ids) // 3])
    inc.compact()
    inc.run(t.letter_requests, t.claims, t.vehicles, t.coverage_lines, t.letter_templates)
    inc.run(t.letter_requests, t.claims, t.vehicles, t.coverage_lines, t.letter_templates)
    expected = render(lookup(t.letter_requests, t.claims, t.vehicles, t.coverage_lines),
                      t.letter_templates)
    assert_same_rows(inc.current().collect(), expected.collect())

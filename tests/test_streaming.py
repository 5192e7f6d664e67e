"""Streaming jobs: results equal the batch forms, across a restart."""

import datetime as d
import uuid

from letterflow.plans.letters import lookup
from letterflow.sources.tables import LETTER_REQUESTS
from letterflow.streaming import jobs as streams

from .fixtures import frames
from .helpers import assert_same_rows

T0 = d.datetime(2024, 5, 1, 10)

# Made-up requests in arrival order; later batches hold requests stamped long
# before requests already seen (one by 400 days), and resubmissions stamped
# earlier than the first request of their claim.
BATCHES = [
    [(1, "CLM-1", "denial", T0), (2, "CLM-2", "acknowledgment", T0 + d.timedelta(days=1)),
     (3, "CLM-404", "denial", T0 + d.timedelta(days=40))],
    [(4, "CLM-1", "denial", T0 - d.timedelta(hours=1)),
     (5, "CLM-2", "acknowledgment", T0 + d.timedelta(days=10)),
     (6, None, "denial", T0 + d.timedelta(days=41))],
    [(7, "CLM-3", "reservation_of_rights", T0 + d.timedelta(days=45)),
     (8, "CLM-4", "acknowledgment", T0 + d.timedelta(days=45)),
     (9, "CLM-4", "acknowledgment", T0 - d.timedelta(days=400))],
]


def land(spark, src, i):
    spark.createDataFrame(BATCHES[i], LETTER_REQUESTS).coalesce(1) \
        .write.parquet(f"{src}/piece-{i:03d}")


def all_requests(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], LETTER_REQUESTS)


def test_request_answers_survive_restart(spark, work_dir):
    claims, vehicles, coverage = frames(spark)
    base = f"letter_base_{uuid.uuid4().hex[:10]}"
    streams.prepare_letter_base(spark, claims, vehicles, coverage, base, f"{work_dir}/base",
                                buckets=4)
    src = f"{work_dir}/in"
    land(spark, src, 0)
    streams.answer_requests(spark, streams.request_stream(spark, src + "/*"), base, work_dir)
    land(spark, src, 1)
    land(spark, src, 2)
    streams.answer_requests(spark, streams.request_stream(spark, src + "/*"), base, work_dir)
    expected = lookup(all_requests(spark), claims, vehicles, coverage)
    assert_same_rows(streams.read_answers(spark, work_dir).collect(), expected.collect())


def test_claims_stream_gives_acknowledgments(spark, work_dir):
    from letterflow.plans.datasets import acknowledgment_dataset
    claims, vehicles, coverage = frames(spark)
    cov = f"{work_dir}/cov"
    streams.prepare_coverage(coverage, cov)
    src = f"{work_dir}/in"
    claims.where("ClaimID <= 4").coalesce(1).write.parquet(f"{src}/a")
    streams.acknowledge_claims(spark, streams.claim_stream(spark, src + "/*"), vehicles, cov,
                               work_dir)
    claims.where("ClaimID > 4").coalesce(1).write.parquet(f"{src}/b")
    streams.acknowledge_claims(spark, streams.claim_stream(spark, src + "/*"), vehicles, cov,
                               work_dir)
    assert_same_rows(streams.read_acknowledgments(spark, work_dir).collect(),
                     acknowledgment_dataset(claims, vehicles, coverage).collect())


def test_a_batch_of_claims_joins_its_own_vehicles_only(spark, work_dir, monkeypatch):
    claims, vehicles, coverage = frames(spark)
    joined, join = [], streams.claim_vehicle_rows

    def counted(batch, own):
        joined.append(sorted(r.ClaimID for r in own.select("ClaimID").collect()))
        return join(batch, own)

    monkeypatch.setattr(streams, "claim_vehicle_rows", counted)
    streams.prepare_coverage(coverage, f"{work_dir}/cov")
    claims.where("ClaimID <= 4").coalesce(1).write.parquet(f"{work_dir}/in/a")
    streams.acknowledge_claims(spark, streams.claim_stream(spark, f"{work_dir}/in/*"), vehicles, f"{work_dir}/cov", work_dir)
    assert joined == [[1, 1, 2, 3]]


def test_daily_counts_count_late_requests(spark, work_dir):
    src = f"{work_dir}/in"
    land(spark, src, 0)
    land(spark, src, 1)
    streams.count_requests_daily(spark, streams.request_stream(spark, src + "/*"), work_dir)
    assert streams.compact_daily_counts(spark, work_dir) == 1
    land(spark, src, 2)
    streams.count_requests_daily(spark, streams.request_stream(spark, src + "/*"), work_dir)
    got = streams.read_daily_counts(spark, work_dir).collect()
    expected = all_requests(spark).selectExpr("to_date(RequestedAt) AS Day", "LetterType") \
        .groupBy("Day", "LetterType").count().collect()
    assert_same_rows(got, expected)


def test_dedup_keeps_earliest_even_if_it_arrives_later(spark, work_dir):
    src = f"{work_dir}/in"
    land(spark, src, 0)
    streams.first_requests(spark, streams.request_stream(spark, src + "/*"), work_dir)
    land(spark, src, 1)
    land(spark, src, 2)
    streams.first_requests(spark, streams.request_stream(spark, src + "/*"), work_dir)
    streams.compact_first_requests(spark, work_dir)
    got = {(r.ClaimNumber, r.LetterType): r.RequestID
           for r in streams.read_first_requests(spark, work_dir).collect()}
    assert got == {("CLM-1", "denial"): 4, ("CLM-2", "acknowledgment"): 2,
                   ("CLM-404", "denial"): 3, ("CLM-3", "reservation_of_rights"): 7,
                   ("CLM-4", "acknowledgment"): 9}


def test_replayed_batch_counts_once(spark, work_dir):
    from letterflow.streaming.sinks import UpdateSink
    sink = UpdateSink(spark, f"{work_dir}/sink", streams.DAILY_SCHEMA)
    batch = spark.createDataFrame([(d.date(2024, 1, 1), "denial", 3)], streams.DAILY_SCHEMA)
    sink.write_batch(batch, 0)
    sink.write_batch(batch, 0)  # the same micro-batch written again after a restart
    got = sink.updates().groupBy("Day", "LetterType").sum("Requests").collect()
    assert [r[2] for r in got] == [3]

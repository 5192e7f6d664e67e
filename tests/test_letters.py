"""Request lookup, rendering, export and the nightly letter run."""

import datetime as d

from letterflow.plans import letters
from letterflow.sources.tables import LETTER_TEMPLATES

from .fixtures import frames, requests

T = d.datetime(2024, 12, 2, 8, 0)
# Made-up requests: matched, unknown claim, unknown and NULL types, NULL claim,
# trailing tab, a resubmission.
REQUESTS = [
    (1, "CLM-1", "acknowledgment", T), (2, "CLM-1", "denial", T),
    (3, "CLM-404", "denial", T), (4, "CLM-2", "reservation_of_rights", T),
    (5, "CLM-2", None, T), (6, None, "denial", T), (7, "CLM-2\t", "denial", T),
    (8, "CLM-1", "denial", T), (9, "CLM-4", "Denial", T), (10, "CLM-4", "acknowledgment", T),
]
TEMPLATES = [("acknowledgment", "Ack {ClaimNumber} {Vehicle} ${BI_PerPerson} {AdjusterName}"),
             ("denial", "Deny {ClaimNumber}: {CoverageDescription}\n{DenialReason}")]


def test_lookup_status_and_rows(spark):
    claims, vehicles, coverage = frames(spark)
    rows = letters.lookup(requests(spark, REQUESTS), claims, vehicles, coverage).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.RequestID, []).append(r)
    status = {k: {r.Status for r in v} for k, v in by_id.items()}
    assert status == {1: {"ok"}, 2: {"ok"}, 3: {"unknown_claim"}, 4: {"unknown_type"},
                      5: {"unknown_type"}, 6: {"unknown_claim"}, 7: {"unknown_claim"},
                      8: {"ok"}, 9: {"unknown_type"}, 10: {"ok"}}
    assert len(by_id[1]) == 2 and len(by_id[2]) == 2 and len(by_id[10]) == 1
    for r in by_id[1]:
        assert r.CoverageDescription is None and r.DenialReason is None
    for r in by_id[2]:
        assert r.BI_PerPerson is None and r.CoverageDescription is not None
    for r in by_id[3] + by_id[4]:
        assert r.Vehicle is None and r.PolicyNumber is None


def test_render_and_export_replace(spark, work_dir):
    claims, vehicles, coverage = frames(spark)
    templates = spark.createDataFrame(TEMPLATES, LETTER_TEMPLATES)
    rendered = letters.render(
        letters.lookup(requests(spark, REQUESTS), claims, vehicles, coverage), templates)
    texts = {(r.RequestID, r.Vehicle): r.LetterText for r in rendered.collect()}
    assert texts[(10, "  ")] == "Ack CLM-4    $ {AdjusterName}"
    assert texts[(1, "2020 Acme Sedan")] == "Ack CLM-1 2020 Acme Sedan $15000 {AdjusterName}"
    assert texts[(2, "2018 Acme Van")] == ("Deny CLM-1: Coverage limits: BI /, PD \n"
                                          "Denial due to policy terms and coverage limitations.")
    export = letters.LetterExport(spark, f"{work_dir}/export")
    export.write(rendered, "first")
    export.write(rendered, "second")
    back = sorted(tuple(r) for r in export.current().collect())
    assert back == sorted(tuple(r) for r in rendered.collect())


def test_letter_batch_report(spark, work_dir):
    claims, vehicles, coverage = frames(spark)
    templates = spark.createDataFrame(TEMPLATES[:1], LETTER_TEMPLATES)  # no denial template
    report = {r.RequestID: (r.Status, r.Letters) for r in letters.letter_batch(
        spark, requests(spark, REQUESTS), claims, vehicles, coverage, templates,
        f"{work_dir}/batch", "run1").collect()}
    assert report[1] == ("ok", 2)
    assert report[2] == ("no_template", 0)
    assert report[3] == ("unknown_claim", 0)
    assert report[4] == ("unknown_type", 0)
    rejects = spark.read.parquet(f"{work_dir}/batch/rejects-run1").count()
    assert rejects == sum(1 for s, n in report.values() if n == 0)


def test_latest_requests(spark):
    rows = [(1, "C", "denial", T), (2, "C", "denial", T + d.timedelta(days=1)),
            (3, "C", "denial", T + d.timedelta(days=1)), (4, "C", None, T)]
    got = letters.latest_requests(requests(spark, rows)).collect()
    assert [(r.RequestID, r.Requests) for r in got] == [(3, 3)]


def test_export_keeps_text_byte_for_byte(spark, work_dir):
    from letterflow.plans.letters import RENDER_SCHEMA
    # Made-up letter texts with line breaks, tabs, quotes and non-Latin letters.
    texts = [(1, "C1", "denial", "  ", "Line one\nLine two\t\"quoted\" $5 {X}\r\nЁжик 日本 ✓"),
             (2, "C2", "acknowledgment", "2020 A B", None)]
    rendered = spark.createDataFrame(texts, RENDER_SCHEMA)
    export = letters.LetterExport(spark, f"{work_dir}/export")
    export.write(rendered, "only")
    assert sorted(tuple(r) for r in export.current().collect()) == sorted(texts)


def test_failed_export_keeps_the_previous_one(spark, work_dir):
    import pytest
    from pyspark.sql import functions as F
    from letterflow.plans.letters import RENDER_SCHEMA
    good = spark.createDataFrame([(1, "C1", "denial", "V", "text")], RENDER_SCHEMA)
    export = letters.LetterExport(spark, f"{work_dir}/export")
    export.write(good, "first")
    failing = good.withColumn("LetterText", F.raise_error(F.lit("render failed")).cast("string"))
    with pytest.raises(Exception):
        export.write(failing, "second")
    assert [tuple(r) for r in export.current().collect()] == [tuple(r) for r in good.collect()]


def test_restricted_lookup_gives_the_same_rows(spark):
    from letterflow.sources.tables import Tables
    from .conftest import ODD
    from .helpers import assert_same_rows
    t = Tables(spark, ODD)
    full = letters.lookup(t.letter_requests, t.claims, t.vehicles, t.coverage_lines)
    cut = letters.lookup(t.letter_requests, t.claims, t.vehicles, t.coverage_lines,
                         restrict_coverage=True)
    assert_same_rows(cut.collect(), full.collect())

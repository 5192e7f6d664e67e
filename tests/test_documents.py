"""Finished letter documents, claim files and recovered requests against plain calculations."""

import datetime as d
import os
import re
from collections import Counter, defaultdict

import pytest

from letterflow import jobs
from letterflow.functions.text import comparable
from letterflow.plans import claim_files, documents
from letterflow.sources.tables import (CLAIM_ADJUSTERS, CLAIMS, COVERAGE_TERMS, LETTER_REQUESTS, LETTER_TEMPLATES,
                                       VEHICLES, read_table)

from .conftest import ODD, SMALL
from .expected import at_loss, letters
from .helpers import assert_same_rows
from .test_requests import reservations

BOTH = pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])


def tables(spark, tables_dir, *names):
    return [[tuple(r) for r in read_table(spark, tables_dir, name).collect()] for name in names]


@BOTH
def test_documents_hold_every_page_once(spark, work_dir, tables_dir):
    asked, templates, claims, vehicles, terms, adjusters = tables(
        spark, tables_dir, "letter_requests", "letter_templates", "claims", "vehicles", "coverage_terms", "claim_adjusters")
    pages = defaultdict(set)
    for r in letters(asked, dict(templates), claims, vehicles, [], terms):
        pages[r[:3]].add(r[6])
    for r in reservations(asked, claims, adjusters, templates):
        if r[-1] is not None:
            pages[r[:3]].add(r[-1])
    expected = [(*key, len(texts), "\f".join(sorted(texts, key=str.encode))) for key, texts in pages.items()]
    found = jobs.letter_documents(spark, tables_dir, work_dir + "/export").collect()
    assert {r.LetterType for r in found} == {"acknowledgment", "denial", "reservation_of_rights"}
    assert_same_rows(found, expected)


def test_repeated_rows_change_no_document(spark):
    # Made-up claims: one with a repeated vehicle, one without vehicles or coverage.
    at = d.datetime(2024, 1, 2)
    claims = spark.createDataFrame([(1, "C1", "P", d.date(2024, 1, 1), "N", at), (2, "C2", None, None, None, at)], CLAIMS)
    vehicles = spark.createDataFrame([(1, "V", 2020, "M", "X"), (1, "W", 2021, "M", "Y")], VEHICLES)
    terms = spark.createDataFrame([("P", "V", "BI", 1, 2, None, None, "TX", None, None)], COVERAGE_TERMS)
    adjusters = spark.createDataFrame([("C1", "A", None, at)], CLAIM_ADJUSTERS)
    asked = spark.createDataFrame([(i, c, kind, at) for i, (c, kind) in enumerate(
        [("C1", "denial"), ("C2", "denial"), ("C1", "reservation_of_rights"), ("C1", "acknowledgment"), ("c1", "denial"), (None, "denial")])],
        LETTER_REQUESTS)
    templates = spark.createDataFrame([("denial", "{Vehicle}: {CoverageDescription}"),
                                       ("reservation_of_rights", "{AdjusterName}")], LETTER_TEMPLATES)
    twice = [x.unionAll(x) for x in (vehicles, terms, adjusters)]
    for v, t, a in ((vehicles, terms, adjusters), twice):
        found = {r.RequestID: (r.Pages, r.Document) for r in documents.letter_documents(asked, claims, v, t, a, templates).collect()}
        assert found == {
            0: (2, "2020 M X: Liability coverage of $1/2, property damage $\f2021 M Y: Coverage limits: BI /, PD "),
            1: (1, "  : Coverage limits: BI /, PD "), 2: (1, "A")}


@BOTH
def test_claim_files_gather_every_row_of_a_claim(spark, work_dir, tables_dir):
    claims, vehicles, terms, adjusters, asked = tables(
        spark, tables_dir, "claims", "vehicles", "coverage_terms", "claim_adjusters", "letter_requests")
    in_order = lambda rows: sorted(rows, key=lambda r: [(x is not None, x.encode() if isinstance(x, str) else x or 0)
                                                        if not isinstance(x, d.datetime) else (True, x) for x in r])
    with_vehicle, lists = {v[0] for v in vehicles}, [defaultdict(list) for _ in range(3)]
    for r in at_loss(claims, vehicles, terms):
        if r[0] in with_vehicle:
            lists[0][r[0]].append(r[4:])
    for number, name, contact, at in adjusters:
        lists[1][number].append((at, name, contact))
    for request, number, kind, at in asked:
        lists[2][number].append((at, request, kind))
    expected = [(*c, *[in_order(x) for x in (lists[0][c[0]], lists[1][c[1]], lists[2][c[1]])]) for c in claims]
    path = f"{work_dir}/files"
    assert_same_rows(jobs.claim_files(spark, tables_dir, path).collect(), expected)
    number = claims[len(claims) // 2][1]
    assert_same_rows(claim_files.find_claim(spark, path, number).collect(), [r for r in expected if r[1] == number])


def test_a_lookup_reads_one_part(spark, work_dir, monkeypatch):
    monkeypatch.setattr(claim_files, "PART_CLAIMS", 100)
    path = f"{work_dir}/files"
    files = read_table(spark, SMALL, "claims").selectExpr("*", "array(1) Vehicles", "array(1) Adjusters", "array(1) Requests")
    claim_files.write_claim_files(files, path, files.count())
    number = files.first().ClaimNumber
    found = claim_files.find_claim(spark, path, number)
    assert found.count() == 1 and len(os.listdir(f"{path}/parts={files.count() // 100 + 1}")) > 5
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*part#\d+ as bigint\) = pmod\(", plan), plan


def test_records_are_joined_in_the_parts_they_are_stored_in(spark, work_dir, monkeypatch):
    monkeypatch.setattr(claim_files, "PART_CLAIMS", 300)
    t = [read_table(spark, SMALL, n) for n in ("claims", "vehicles", "coverage_terms", "claim_adjusters", "letter_requests")]
    n = t[0].count()
    parts = claim_files.parts_for(n)
    claim_files.write_claim_files(claim_files.claim_files(*t, parts), f"{work_dir}/files", n)
    stored = [[f for f in os.listdir(f"{work_dir}/files/parts={parts}/part={i}") if f.endswith(".parquet")] for i in range(parts)]
    assert parts > 1 and [len(files) for files in stored] == [1] * parts


@BOTH
def test_rejected_requests_are_recovered(spark, work_dir, tables_dir):
    claims, vehicles, templates = tables(spark, tables_dir, "claims", "vehicles", "letter_templates")
    per_claim, named = Counter(v[0] for v in vehicles), {}
    rows_of = {c[1]: per_claim[c[0]] or 1 for c in claims}

    def meant(typed, known):
        alike = {k for k in known if typed and typed.strip() and k.strip().lower() == typed.strip().lower()}
        return typed if typed in known else alike.pop() if len(alike) == 1 else None

    for number in rows_of:
        named.setdefault(number.strip().lower(), set()).add(number)
    expected = []
    for r in jobs.letter_requests_validation(spark, tables_dir).where("Reason is not null").collect():
        claim = meant(r.ClaimNumber, named.get((r.ClaimNumber or "").strip().lower(), ()))
        kind = meant(r.LetterType, dict(templates))
        n = 0 if claim is None or kind is None else 1 if kind == "reservation_of_rights" else rows_of[claim]
        expected.append((*r, claim, kind, n))
    found = jobs.rejected_request_recovery(spark, tables_dir, work_dir + "/out").collect()
    assert_same_rows(found, expected)
    assert {r.Letters > 0 for r in found} == {True, False}
    still = spark.read.parquet(f"{work_dir}/out/report/outcome=quarantined")
    assert still.where("Reason is null or Letters > 0").count() == 0
    assert still.count() == sum(r.Letters == 0 for r in found)
    written = spark.read.json(f"{work_dir}/out/letters/recovered")
    assert written.count() == sum(r.Letters for r in found)


def test_two_alike_claims_are_not_guessed_at(spark):
    # Made-up numbers: "a1" could mean either of two claims, "A1" is one of them.
    claims = spark.createDataFrame([(1, "A1", *[None] * 4), (2, "A1 ", *[None] * 4), (3, "É 2", *[None] * 4)], CLAIMS)
    templates = spark.createDataFrame([("denial", "x")], LETTER_TEMPLATES)
    asked = spark.createDataFrame([(1, "a1", "denial", None), (2, "A1", "Denial", None), (3, "　é 2\t", "denial", None),
                                   (4, " ", "denial", None), (5, "A1", "denial", None)], LETTER_REQUESTS)
    found = {r.RequestID: (r.Reason, r.RightClaim, r.RightType) for r in documents.corrected_requests(asked, claims, templates).collect()}
    assert found == {1: ("unknown_claim", None, "denial"), 2: ("unknown_letter_type", "A1", "denial"),
                     3: ("unknown_claim", "É 2", "denial"), 4: ("missing_claim_number", None, "denial")}


def test_comparable_trims_by_every_script(spark):
    rows = spark.createDataFrame([("  A  b  \n",), ("  ",), (None,), ("",)], "x string")
    assert [r[0] for r in rows.select(comparable("x")).collect()] == ["a  b", None, None, None]

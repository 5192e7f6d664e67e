"""Reservation-of-rights letters and acknowledgment deadlines against plain calculations."""

import datetime as d

import pytest

from letterflow import jobs
from letterflow.plans import letters, reports
from letterflow.sources.tables import CLAIM_ADJUSTERS, CLAIMS, LETTER_TEMPLATES, read_table

from .conftest import ODD, SMALL
from .expected import filled
from .fixtures import requests
from .helpers import assert_same_rows


def reservations(asked, claims, adjusters, templates):
    """One row per request for a reservation of rights."""
    by_number, last = {c[1]: c for c in claims}, {}
    order = lambda a: (a[3], a[1] is not None, (a[1] or "").encode(), a[2] is not None, (a[2] or "").encode())
    for a in adjusters:
        last[a[0]] = max(last.get(a[0], a), a, key=order)
    template, out = dict(templates).get("reservation_of_rights"), []
    names = letters.RESERVATION_COLUMNS
    for request, number, kind, _ in asked:
        if kind != "reservation_of_rights":
            continue
        claim = by_number.get(number)
        if claim is None:
            out.append((request, number, kind, "unknown_claim", *[None] * 6))
            continue
        row = (request, number, kind, "ok", claim[2], claim[4], claim[3], *last.get(number, [None] * 3)[1:3])
        out.append((*row, template and filled(template, dict(zip(names, row)))))
    return out


def deadlines(claims, asked, days=15):
    first, reached = {}, max((r[3] for r in asked), default=None)
    for _, number, kind, at in asked:
        if kind == "acknowledgment":
            first[number] = min(first.get(number, at), at)
    out = []
    for claim_id, number, _, _, _, reported in claims:
        due, at = reported + d.timedelta(days=days), first.get(number)
        outcome = ("on_time" if at <= due else "late") if at else "overdue" if reached and reached > due else "open"
        out.append((claim_id, number, reported, due, at, outcome))
    return out


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_tables(spark, tables_dir):
    asked, claims, adjusters, templates = ([tuple(r) for r in read_table(spark, tables_dir, name).collect()] for name in (
        "letter_requests", "claims", "claim_adjusters", "letter_templates"))
    assert_same_rows(jobs.reservation_of_rights_letters(spark, tables_dir).collect(),
                     reservations(asked, claims, adjusters, templates))
    assert_same_rows(jobs.acknowledgment_deadlines(spark, tables_dir).collect(), deadlines(claims, asked))


def test_ties_between_adjusters(spark):
    at = d.datetime(2024, 5, 1, 9)
    # Made-up assignments: the same hour with and without a name, and a row without a claim.
    adjusters = [("C1", None, "z", at), ("C1", "Ann", None, at), ("C1", "Ann", "a@x", at), ("C1", "Zoe", "old", at - d.timedelta(hours=1)),
                 ("C2", None, None, at), ("C9", "Nobody", "n", at)]
    claims = [(1, "C1", "P", None, "N", at), (2, "C2", "P", None, "N", at), (3, "C3", "P", None, "N", at)]
    asked = [(i, f"C{n}" if n else None, "reservation_of_rights", at) for i, n in enumerate([1, 1, 2, 3, 9, 0])]
    for templates in ([("reservation_of_rights", "{AdjusterName}|{LossDate}|{LetterText}|$1 {x")], [("denial", "x")]):
        found = letters.reservation_letters(requests(spark, asked), spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(
            adjusters, CLAIM_ADJUSTERS), spark.createDataFrame(templates, LETTER_TEMPLATES)).collect()
        assert_same_rows(found, reservations(asked, claims, adjusters, templates))
    assert {r.RequestID: r.AdjusterContact for r in found}[0] == "a@x"


def test_deadlines_at_their_limits(spark):
    reported, second = d.datetime(2024, 3, 1, 12), d.timedelta(seconds=1)
    due = reported + d.timedelta(days=15)
    claims = spark.createDataFrame([(i, f"C{i}", "P", None, "N", reported if i < 4 else due) for i in range(5)], CLAIMS)
    asked = [(1, "C0", "acknowledgment", due), (2, "C1", "acknowledgment", due + second), (3, "C2", "denial", reported),
             (4, "C3", "acknowledgment", reported - second), (5, "C3", "acknowledgment", due + second)]
    outcomes = lambda rows: {r.ClaimID: r.Outcome for r in reports.acknowledgment_deadlines(claims, requests(spark, rows)).collect()}
    assert outcomes(asked) == {0: "on_time", 1: "late", 2: "overdue", 3: "on_time", 4: "open"}
    assert outcomes([]) == dict.fromkeys(range(5), "open")

"""Coverage pivots and the reports built on claim-vehicle rows, against a plain calculation."""

from collections import Counter, defaultdict, namedtuple

import pytest

from letterflow import jobs
from letterflow.sources.tables import read_table

from .conftest import ODD, SMALL
from .expected import AMOUNTS, sentence
from .helpers import assert_same_rows

Row = namedtuple("Row", "claim vehicle vin label cover")
NOTHING = (None,) * len(AMOUNTS), None


class Plain:
    """All claims with their vehicles, and the coverage of every policy vehicle."""

    def __init__(self, spark, tables_dir):
        claims, vehicles, self.lines = ([tuple(r) for r in read_table(spark, tables_dir, name).collect()]
                                        for name in ("claims", "vehicles", "coverage_lines"))
        groups, named = defaultdict(list), defaultdict(list)
        for line in self.lines:
            groups[line[:2]].append(line)
        most = lambda values: max((v for v in values if v is not None), default=None)
        self.cover = {key: (tuple(most(x[at] for x in own if x[2] == code) for code, at in AMOUNTS), most(x[7] for x in own))
                      for key, own in groups.items()}
        for v in vehicles:
            named[v[0]].append(v)
        self.rows = []
        for claim in claims:
            for v in named[claim[0]] or [None]:
                _, vin, *label = v or [None] * 5
                key = (claim[2], vin)
                self.rows.append(Row(claim, v is not None, vin, " ".join("" if x is None else str(x) for x in label),
                                     self.cover.get(key) if None not in key else None))


@pytest.fixture(scope="module", params=[SMALL, ODD], ids=["sf0.001", "odd"])
def tables(spark, request):
    return request.param, Plain(spark, request.param)


def test_pivots_and_wording(spark, tables):
    tables_dir, plain = tables
    groups = [(*key, *amounts, state) for key, (amounts, state) in plain.cover.items()]
    assert_same_rows(jobs.coverage_state_pivot(spark, tables_dir).collect(), groups)
    assert_same_rows(jobs.coverage_pivot(spark, tables_dir).collect(), [g[:-1] for g in groups])
    assert_same_rows(jobs.coverage_wording(spark, tables_dir).collect(),
                     [(*g[:2], g[-1], sentence(g[-1], g[2:-1])) for g in groups])


def test_claim_rows(spark, tables):
    tables_dir, plain = tables
    rows = [(r.claim[0], r.claim[1], r.claim[2], r.vin, r.label) for r in plain.rows]
    assert_same_rows(jobs.claim_vehicle_rows(spark, tables_dir).collect(), rows)
    assert_same_rows(jobs.claim_coverage_base(spark, tables_dir).collect(),
                     [(*row, *(r.cover or NOTHING)[0]) for row, r in zip(rows, plain.rows)])


def test_wording_counts_and_uncovered_vehicles(spark, tables):
    tables_dir, plain = tables
    used, uncovered, missed = Counter(), Counter(), []
    policies = {line[0] for line in plain.lines}
    for r in plain.rows:
        state = (r.cover or NOTHING)[1]
        name = state if state in ("CA", "TX") else "other"
        used[name] += 1
        uncovered[name] += r.cover is None
        if r.vehicle and r.cover is None:
            reason = ("no_policy" if r.claim[2] is None else "no_vin" if r.vin is None
                      else "policy_unknown" if r.claim[2] not in policies else "vin_not_on_policy")
            missed.append((*r.claim[:3], r.vin, reason))
    assert_same_rows(jobs.denial_wording_counts(spark, tables_dir).collect(), [(n, used[n], uncovered[n]) for n in used])
    assert_same_rows(jobs.uncovered_vehicles(spark, tables_dir).collect(), missed)


def test_letter_readiness(spark, tables):
    tables_dir, plain = tables
    by_claim, expected = defaultdict(list), []
    for r in plain.rows:
        by_claim[r.claim].append(r)
    for claim, rows in by_claim.items():
        vehicles, covered = sum(r.vehicle for r in rows), sum(r.cover is not None for r in rows)
        blanks = sum((r.cover or NOTHING)[0].count(None) for r in rows)
        filled = all((claim[i] or "").strip() for i in (2, 4)) and claim[3] is not None
        expected.append((*claim[:2], vehicles, covered, blanks, filled and vehicles > 0 and covered == vehicles and not blanks))
    assert_same_rows(jobs.claim_letter_readiness(spark, tables_dir).collect(), expected)

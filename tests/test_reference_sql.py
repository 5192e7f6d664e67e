"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from letterflow import jobs
from letterflow.plans.sql import available, reference_sql
from letterflow.sources.tables import read_table

from .conftest import ODD, SMALL
from .expected import acknowledgments, denials
from .helpers import assert_same_rows, duck

# SQL files stating helper results rather than a job of the same name.
NOT_JOBS = {"daily_request_counts", "first_letter_requests"}
NAMES = [n for n in available() if n not in NOT_JOBS]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables_dir, name):
    got = getattr(jobs, name)(spark, tables_dir).collect()
    expected = duck(tables_dir).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("lenient", [False, True], ids=["exact", "lenient"])
@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_letter_datasets_match_a_plain_calculation(spark, tables_dir, lenient):
    tables = [[tuple(r) for r in read_table(spark, tables_dir, name).collect()]
              for name in ("claims", "vehicles", "coverage_lines")]
    suffix = "_lenient" if lenient else ""
    got = getattr(jobs, f"acknowledgment_dataset{suffix}")(spark, tables_dir).collect()
    assert_same_rows(got, acknowledgments(*tables, lenient=lenient))
    got = getattr(jobs, f"denial_dataset{suffix}")(spark, tables_dir).collect()
    assert_same_rows(got, denials(*tables, lenient=lenient))
    if not lenient:
        assert_same_rows(jobs.denial_dataset_with_reason(spark, tables_dir).collect(), got)


def test_denial_reason_is_data(spark):
    # Made-up reason text with quotes, braces, '$', a line break and non-Latin letters.
    reason = "It's {DenialReason} $1; DROP TABLE x --\nОтказ 拒绝 " + "x" * 300
    rows = jobs.denial_dataset_with_reason(spark, SMALL, reason=reason) \
        .select("DenialReason").distinct().collect()
    assert [r[0] for r in rows] == [reason]

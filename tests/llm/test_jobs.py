"""Tests for the corpus jobs on sample and empty tables."""

import re

import pytest

from tabwright.llm import corpus, jobs, jobs_sql
from tabwright.runtime import create_small_dataframe
from tests.helpers import assert_matches_sql, physical_plan

SQL_BY_JOB = {
    jobs.archive_pages: jobs_sql.ARCHIVED_PAGES_SQL,
    jobs.dedup_lines: jobs_sql.LINE_DEDUP_SQL,
    jobs.dedup_documents: jobs_sql.EXACT_DUPLICATES_SQL,
    jobs.group_near_copies: jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
}
JOBS_WITHOUT_SQL = [
    jobs.tokenize_documents,
    jobs.rate_toxicity,
    jobs.scan_licenses,
    jobs.scan_secrets,
    jobs.dedup_passages,
    jobs.find_benchmark_leaks,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages"):
        create_small_dataframe(spark, [], getattr(corpus, name.upper())).write.parquet(
            f"{base_dir}/{name}.parquet"
        )
    return str(base_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, medium_dir, job):
    result_df = job(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, SQL_BY_JOB[job])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "job", [*SQL_BY_JOB, *JOBS_WITHOUT_SQL], ids=lambda job: job.__name__
)
def test_job_returns_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

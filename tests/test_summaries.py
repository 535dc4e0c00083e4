"""Tests for declarative summary tables, their data quality checks, and resumable job runs."""

from dataclasses import replace
from datetime import date

import pytest

from quayside.plans.checks import Check, CheckFailedError, min_rows_check
from quayside.plans.runs import run_jobs, get_run_status
from quayside.plans.summaries import (
    SummarySpec,
    build_summaries,
    build_summary,
    build_check_report,
)
from quayside.sources.tables import scan_table
from tests.support import SimulatedCrash, as_multiset, list_table_names

DAY = date(2024, 6, 30)
FAIL_IF_RUN_CHECK = Check(
    "SELECT raise_error('this check should have been skipped')", 0
)


@pytest.fixture
def spec(target):
    return SummarySpec(
        target,
        ["key"],
        "SELECT id, id * 2 FROM {numbers}",
        schema="key INT, doubled DOUBLE",
    )


@pytest.mark.parametrize(
    ("phase", "table"), [("input_checks", "numbers"), ("output_checks", "stage")]
)
def test_min_rows_check_passes_at_threshold_and_fails_below(
    spark, workspace, spec, phase, table
):
    spec = replace(spec, **{phase: [min_rows_check(table, 12)]})
    with pytest.raises(CheckFailedError, match="gave 11, under 12"):
        build_summary(spark, spec, numbers=spark.range(11))
    assert scan_table(spark, spec.target).isEmpty()
    assert list_table_names(spark, workspace) == ["target"]

    build_summary(spark, spec, numbers=spark.range(12))
    assert as_multiset(scan_table(spark, spec.target)) == as_multiset(
        (key, key * 2.0) for key in range(12)
    )


def test_output_checks_run_on_staging_table_before_merge(spark, spec):
    build_summary(spark, spec, numbers=spark.range(20))
    with pytest.raises(CheckFailedError):
        build_summary(
            spark,
            replace(spec, output_checks=[min_rows_check("stage", 12)]),
            numbers=spark.range(50, 52),
        )
    assert scan_table(spark, spec.target).count() == 20


@pytest.mark.parametrize(
    "query", ["SELECT 0", "SELECT CAST(NULL AS INT)", "SELECT 5 WHERE false"]
)
def test_checks_stop_at_first_failure(spark, spec, query):
    with pytest.raises(CheckFailedError):
        build_summary(
            spark,
            replace(spec, input_checks=[Check(query, 1), FAIL_IF_RUN_CHECK]),
            numbers=spark.range(3),
        )


def test_failed_check_does_not_block_other_summaries(spark, workspace, spec):
    failing_spec = replace(
        spec,
        target=workspace.table("refused"),
        input_checks=[min_rows_check("numbers", 99)],
    )
    assert list(
        build_summaries(spark, [failing_spec, spec], numbers=spark.range(3))
    ) == [failing_spec.target]
    assert scan_table(spark, spec.target).count() == 3


def test_check_report_is_read_only_and_uses_target_column_names(spark, workspace, spec):
    checks = [Check("SELECT max(key) FROM {stage}", 5), FAIL_IF_RUN_CHECK]
    spec = replace(
        spec, input_checks=[min_rows_check("numbers", 3)], output_checks=checks
    )
    expected = [
        (1, "input", 3, 3, "passed"),
        (2, "output", 2, 5, "failed"),
        (3, "output", None, 0, "skipped"),
    ]
    assert as_multiset(
        build_check_report(spark, spec, numbers=spark.range(3))
    ) == as_multiset(expected)
    assert list_table_names(spark, workspace) == []


class FlakyJob:
    """A job that raises each of ``errors`` once, and then succeeds."""

    def __init__(self, *errors):
        self.errors, self.calls = list(errors), 0

    def __call__(self):
        self.calls += 1
        if self.errors:
            raise self.errors.pop(0)


def test_failed_job_is_retried_once_and_rerun_skips_succeeded_jobs(spark, target):
    jobs = {
        "broken": FlakyJob(OSError(), OSError()),
        "flaky": FlakyJob(OSError()),
        "sound": FlakyJob(),
    }
    assert run_jobs(spark, jobs, DAY, target) == ["broken"]
    expected = [
        ("broken", "failed", 2),
        ("flaky", "succeeded", 2),
        ("sound", "succeeded", 1),
    ]
    assert as_multiset(get_run_status(spark, DAY, target)) == as_multiset(expected)

    assert run_jobs(spark, jobs, DAY, target) == []
    assert [job.calls for job in jobs.values()] == [3, 2, 1]
    run_jobs(spark, jobs, date(2024, 7, 1), target)
    assert [job.calls for job in jobs.values()] == [4, 3, 2]


def test_chained_jobs_wait_for_upstream_and_resume_after_crash(spark, target):
    jobs = {"first": FlakyJob(OSError()), "second": FlakyJob(SimulatedCrash())}
    assert run_jobs(spark, jobs, DAY, target, retries=0, chained=True) == ["first"]
    assert jobs["second"].calls == 0
    with pytest.raises(SimulatedCrash):
        run_jobs(spark, jobs, DAY, target, chained=True)
    assert run_jobs(spark, jobs, DAY, target, chained=True) == []
    assert [job.calls for job in jobs.values()] == [2, 2]

"""Tests for rerunning NPS survey jobs."""

from datetime import date

import pytest
from quayside.nps.daily import publish_daily_nps
from quayside.sources.datasets import SURVEY_SCHEMA
from quayside.sources.tables import create_literal_df, scan_table
from tests.support import SimulatedCrash, as_multiset


def answers(spark, *rows):
    """Build a survey response DataFrame from ``(id, day of January, score)`` tuples."""
    survey_rows = [
        (response_id, day and f"2024-01-{day:02}", score, None, "2024-02-01", None)
        for response_id, day, score in rows
    ]
    return create_literal_df(spark, survey_rows, SURVEY_SCHEMA)


def stop(*_, **__):
    raise SimulatedCrash


def test_publish_daily_nps_is_idempotent_for_non_null_dates(spark, target):
    for _ in range(2):
        publish_daily_nps(answers(spark, (1, 5, 10), (2, None, 0)), target)
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(date(2024, 1, 5), 1.0), (None, -1.0), (None, -1.0)]
    )

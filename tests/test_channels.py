"""Tests for channel reports built from a checkpointed touches join."""

import pytest

from quayside.channels import attribution, audience, sql
from quayside.channels.queries import read_sessions
from quayside.channels.touches import touches_to_spans, touches
from quayside.session import checkpoint
from tests.support import assert_matches_sql, at


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (audience.monthly_users, sql.MONTHLY_USERS),
        (audience.cohort_retention, sql.COHORT_RETENTION),
        (attribution.attribution_credit, sql.ATTRIBUTION_CREDIT),
    ],
    ids=["monthly_users", "cohort_retention", "attribution_credit"],
)
def test_reports_from_checkpointed_touches_match_sql(
    spark, hostile_dir, report, expected
):
    touches_df = checkpoint(touches(*read_sessions(spark, hostile_dir)))
    assert_matches_sql(report(touches_to_spans(touches_df)), expected, hostile_dir)

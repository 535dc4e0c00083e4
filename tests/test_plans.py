"""Tests for the physical plan properties needed to handle large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.channels import queries as channels
from quayside.channels.touches import session_spans, touches
from quayside.forecasts import queries as forecasts
from quayside.names import queries as names
from quayside.nps import queries as nps
from quayside.operators.merge import anti_join
from quayside.quality import queries as quality
from quayside.sheets import queries as sheets
from quayside.sources import queries as sources
from tests.support import get_final_plan

REPORTS = [
    channels.approx_channel_overlap,
    channels.channel_cohort_retention,
    channels.channel_cost_per_new_user,
    channels.channel_transitions,
    forecasts.forecast_drift_by_lead,
    forecasts.forecast_local_dates,
    names.name_list_changes,
    nps.nps_by_preceding_channel,
    nps.nps_rolling_window,
    quality.forecast_coverage_gaps,
    quality.nps_replica_reconcile,
    sheets.sheet_header_drift,
    sources.csv_load_errors,
]


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, sample_dir, query):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop",
        get_final_plan(query(spark, sample_dir)),
    )


@pytest.mark.parametrize("query", REPORTS)
def test_reports_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_daily_nps_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_final_plan(nps.nps_formula_comparison(spark, sample_dir))
    assert "ReadSchema: struct<created_at:timestamp_ntz,score:int>" in plan
    assert plan.count("Exchange") == 1


def test_latest_version_is_selected_before_shuffle(spark, sample_dir):
    plan = get_final_plan(forecasts.forecast_as_of(spark, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "LessThanOrEqual(created_date" in plan


def test_response_json_is_parsed_in_single_plan_node(spark, sample_dir):
    plan = get_final_plan(forecasts.forecast_local_dates(spark, sample_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "operator",
    [
        touches,
        session_spans,
        lambda left_df, right_df: anti_join(left_df, right_df, ["sessionid"]),
    ],
)
def test_hot_session_key_triggers_aqe_skew_join(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    row_id = F.col("id")
    sessionid = (
        F.when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
        .alias("sessionid")
    )
    ids_df = session.range(30_000, numPartitions=8)
    sessions_df = ids_df.select(
        row_id.alias("userid"), sessionid, F.lit("ads").alias("channel")
    )
    timestamps_df = ids_df.select(
        sessionid,
        F.make_timestamp_ntz(*map(F.lit, (2024, 1, 1, 0, 0)), row_id % 3).alias("ts"),
    )
    assert "skew=true" in get_final_plan(operator(sessions_df, timestamps_df))

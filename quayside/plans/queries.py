"""Build declarative summaries from a directory of input tables and publish them to a new workspace."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.checks import min_rows_check
from quayside.plans.summaries import SummarySpec, build_summaries, rebuild_from_query
from quayside.plans.writes import full_refresh
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import scan_table
from quayside.workspace import Workspace

MIN_INPUT_ROWS = 1000

# Summary name -> (input table, query, minimum row count required to publish).
VOLUME_SUMMARIES = {
    "monthly_responses": (
        "nps_responses",
        """SELECT date_format(month, 'yyyy-MM'), count(*)
           FROM (SELECT trunc(CAST(created_at AS DATE), 'month') AS month FROM {nps_responses})
           WHERE month IS NOT NULL GROUP BY month""",
        12,
    ),
    "channel_rows": (
        "user_session_channel",
        "SELECT channel, count(*) FROM {user_session_channel} WHERE channel IS NOT NULL GROUP BY channel",
        1,
    ),
    "daily_sessions": (
        "session_timestamp",
        """SELECT CAST(CAST(ts AS DATE) AS STRING), count(DISTINCT sessionid)
           FROM {session_timestamp} WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)""",
        12,
    ),
}

USER_ACTIVITY = """
    SELECT userid, count(*) AS session_rows, count(DISTINCT channel) AS channels FROM {sessions} GROUP BY userid"""


def summary_from_spec(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Build the volume summaries ``num_runs`` times and return their union. Any that fails a check stays empty."""
    workspace = Workspace.create(spark)
    inputs, specs = {}, {}
    for name, (source, query, min_rows) in VOLUME_SUMMARIES.items():
        inputs[source] = read_dataset(spark, data_dir, source)
        specs[name] = SummarySpec(
            target=workspace.table(name),
            keys=["summary_key"],
            schema="summary_key STRING, metric BIGINT",
            query=query,
            input_checks=[min_rows_check(source, MIN_INPUT_ROWS)],
            output_checks=[min_rows_check("stage", min_rows)],
        )
    for _ in range(num_runs):
        build_summaries(spark, list(specs.values()), **inputs)
    summaries = [
        scan_table(spark, spec.target).select(F.lit(name).alias("summary"), "*")
        for name, spec in specs.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def refreshed_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the warehouse survey table from its source and return the result."""
    target = Workspace.create(spark).copy_of(
        read_dataset(spark, data_dir, "nps_responses"), "nps"
    )
    full_refresh(read_dataset(spark, data_dir, "nps_source"), target)
    return scan_table(spark, target)


def rebuilt_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild per-user session and channel counts from SQL in a staging table, swap it in and return the result."""
    target = Workspace.create(spark).table("user_activity")
    rebuild_from_query(
        spark,
        USER_ACTIVITY,
        target,
        sessions=read_dataset(spark, data_dir, "user_session_channel"),
    )
    return scan_table(spark, target)

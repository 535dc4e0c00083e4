"""Tests for the CLI, run in the shared test SparkSession. The access key is a dummy value."""

import json
import re
from datetime import date

import pytest

from quayside.channels.sql import FIRST_LAST_CHANNELS
from quayside.cli import main
from quayside.forecasts.sql import MERGED_HISTORY, REFRESHED_FORECASTS
from quayside.names.sql import CURRENT_LINES
from quayside.nps.sql import DAILY_NPS_BY_SUM, REPLICA
from quayside.session import get_checkpoint_dir
from quayside.sheets.loads import CHANNEL_SPEND_SPEC
from quayside.sheets.sql import INTEGER_TABLE, SPEND_TABLE
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import create_table, create_literal_df, scan_table
from tests.support import assert_matches_sql, as_multiset, local_path


@pytest.fixture
def run(spark):
    def run_command(*args, **options):
        flags = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", value)
        ]
        return main([str(arg) for arg in (*args, *flags)], spark)

    return run_command


def test_daily_loads_populate_targets_once_per_run_date(
    spark, run, workspace, hostile_dir
):
    for run_date in ("2024-06-30", "2024-06-30", "2024-07-01"):
        assert (
            run(
                "daily-loads",
                data_dir=hostile_dir,
                database=workspace.database,
                run_date=run_date,
            )
            == 0
        )
    assert scan_table(spark, workspace.table("load_log")).count() == 10
    expected_sql_by_table = {
        "forecast": REFRESHED_FORECASTS,
        "forecast_history": MERGED_HISTORY,
        "name_gender": CURRENT_LINES,
        "sheet_ints": INTEGER_TABLE,
        "nps": REPLICA,
    }
    partitioned = {"forecast_history": "forecast_versions", "nps": "nps_responses"}
    for table, sql in expected_sql_by_table.items():
        columns = (
            read_dataset(spark, hostile_dir, partitioned[table]).columns
            if table in partitioned
            else "*"
        )
        assert_matches_sql(
            scan_table(spark, workspace.table(table)).select(columns), sql, hostile_dir
        )


def test_daily_loads_fail_after_exhausting_retries(spark, run, workspace, tmp_path):
    options = {
        "database": workspace.database,
        "run_date": "2024-06-30",
        "jobs": "name_gender_refresh",
    }
    assert run("daily-loads", data_dir=tmp_path, retry_delay=0, **options) == 1
    log_df = scan_table(spark, workspace.table("load_log"))
    assert as_multiset(log_df.select("attempt", "status")) == as_multiset(
        [(1, "failed"), (2, "failed")]
    )


def test_fetch_and_load_forecasts(spark, run, workspace, target, tmp_path):
    (tmp_path / "key").write_text("made-up-key\n")
    locations_df = create_literal_df(
        spark, [(7, 1.0, 2.0)], "location_id LONG, lat DOUBLE, lon DOUBLE"
    )
    endpoint_file = tmp_path / "service"
    responses_table = workspace.table("replies")
    options = {
        "locations": workspace.copy_of(locations_df, "places"),
        "key_file": tmp_path / "key",
        "target": responses_table,
    }
    assert run("fetch-forecasts", endpoint=endpoint_file.as_uri(), **options) == 1

    endpoint_file.write_text(
        '{"daily": [0, {"dt": 0, "temp": {"day": 2, "min": 1, "max": 3}}]}'
    )
    assert run("fetch-forecasts", endpoint=endpoint_file.as_uri(), **options) == 0
    assert (
        run(
            "load-forecasts",
            replies=responses_table,
            target=target,
            zone="America/Lima",
        )
        == 0
    )
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(7, date(1969, 12, 31), 2.0, 1.0, 3.0)]
    )

    assert (
        run("fetch-forecasts", endpoint=(tmp_path / "outage").as_uri(), **options) == 1
    )
    assert run("load-forecasts", replies=responses_table, target=target) == 0
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(7, date(1970, 1, 1), 2.0, 1.0, 3.0)]
    )

    history_table = workspace.table("history")
    ledger_table = workspace.table("ledger")
    assert (
        run(
            "load-forecasts",
            replies=responses_table,
            target=history_table,
            ledger=ledger_table,
        )
        == 0
    )
    assert (
        scan_table(spark, history_table).count(),
        scan_table(spark, ledger_table).count(),
    ) == (1, 3)


def test_load_lists_overwrites_target(spark, run, target, tmp_path):
    (tmp_path / "list.csv").write_text("name,gender\nO'Neil,M\n")
    assert run("load-lists", (tmp_path / "list.csv").as_uri(), target=target) == 0
    assert as_multiset(scan_table(spark, target).drop("url")) == as_multiset(
        [(2, "O'Neil", "M")]
    )

    (tmp_path / "other.csv").write_text("name,gender\nAda,F\n")
    assert run("load-lists", (tmp_path / "other.csv").as_uri(), target=target) == 0
    assert as_multiset(scan_table(spark, target).drop("url")) == as_multiset(
        [(2, "Ada", "F")]
    )


def test_merge_applies_partition_layout(spark, run, workspace, target):
    source = workspace.copy_of(
        create_literal_df(spark, [(1, 1), (12, 1)], "id INT, version INT"), "source"
    )
    assert (
        run(
            "merge",
            source=source,
            target=target,
            keys="id",
            order_by="version",
            layout="ids:id:10",
        )
        == 0
    )
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(1, 1, 0), (12, 1, 1)]
    )


def test_load_csv_and_bulk_load(spark, run, workspace, target, tmp_path):
    create_table(spark, target, "flag BOOLEAN")
    for body, exit_code in [("flag\ntrue\nmaybe\n", 1), ("flag\ntrue\n", 0)]:
        (tmp_path / "flags.csv").write_text(body)
        assert (
            run("load-csv", tmp_path / "flags.csv", "--header", target=target)
            == exit_code
        )
    assert as_multiset(scan_table(spark, target)) == as_multiset([(True,)])
    assert (
        run(
            "bulk-load",
            tmp_path,
            "--header",
            schema="flag BOOLEAN",
            target=workspace.table("bulk"),
        )
        == 0
    )
    assert as_multiset(scan_table(spark, workspace.table("bulk"))) == as_multiset(
        [("flags.csv", True)]
    )


def test_sync_sheets_preserves_existing_rows_on_download_failure(
    spark, run, workspace, target, tmp_path
):
    """Load 1 resolves to the first tab, even when only the second tab can be downloaded."""
    loads = [
        (1, "book", None, "target", None),
        (2, "book", "b", "target", None),
        (3, "gone", None, "target", None),
    ]
    schema = "load_id LONG, sheet_id STRING, tab STRING, target_table STRING, header_line INT"
    loads = create_literal_df(spark, loads, schema)
    metadata = {
        "sheets": [
            {"properties": {"title": title, "index": index}}
            for index, title in enumerate("ab")
        ]
    }
    (tmp_path / "book").write_text(json.dumps(metadata))
    (tmp_path / "token").write_text("made-up")
    options = {
        "loads": workspace.copy_of(loads, "loads"),
        "token_file": tmp_path / "token",
        "schema": "n INT",
    }
    for run_no, titles in [(1, "ab"), (2, "b")]:
        for title in titles:
            (tmp_path / f"{run_no}'{title}'").write_text(
                json.dumps({"values": [["n"], [str(run_no)]]})
            )
        endpoints = {
            "service": f"{tmp_path.as_uri()}/{{sheet_id}}",
            "values": f"{tmp_path.as_uri()}/{run_no}{{range}}",
        }
        assert run("sync-sheets", target=target, **endpoints, **options) == 0
    assert as_multiset(scan_table(spark, target)) == as_multiset([(1, 2, 1), (2, 2, 2)])
    rejected_df = scan_table(spark, f"{target}_rejects").select("load_id", "reason")
    assert as_multiset(rejected_df) == as_multiset(
        [(1, "download_failed"), (3, "download_failed")]
    )


def test_report_cleans_up_checkpoints(spark, run, target, hostile_dir):
    checkpoint_dir = local_path(get_checkpoint_dir(spark)) / "quayside_checkpoints"
    checkpoints_before = set(checkpoint_dir.glob("*"))
    assert (
        run("report", "channel_transitions", data_dir=hostile_dir, target=target) == 0
    )
    assert set(checkpoint_dir.glob("*")) == checkpoints_before


def test_load_sheets_for_single_target(spark, run, workspace, hostile_dir):
    inputs = {
        "loads": f"{hostile_dir}/sheet_loads.parquet",
        "tabs": f"{hostile_dir}/sheet_tabs.parquet",
    }
    target = workspace.table("channel_spend")
    schema = CHANNEL_SPEND_SPEC.schema
    assert (
        run(
            "load-sheets",
            "--strip-currency",
            percentages="rate",
            schema=schema,
            target=target,
            **inputs,
        )
        == 0
    )
    assert_matches_sql(scan_table(spark, target), SPEND_TABLE, hostile_dir)


def test_checked_daily_nps_enforces_default_min_responses(
    spark, run, target, hostile_dir
):
    source = f"{hostile_dir}/nps_responses.parquet"
    assert run("daily-nps", "--checked", source=source, target=target) == 1
    assert not spark.catalog.tableExists(target)
    assert (
        run("daily-nps", "--checked", source=source, target=target, min_responses=1000)
        == 0
    )
    assert_matches_sql(scan_table(spark, target), DAILY_NPS_BY_SUM, hostile_dir)


def test_channel_summary(spark, run, target, hostile_dir):
    sessions_path = f"{hostile_dir}/user_session_channel.parquet"
    timestamps_path = f"{hostile_dir}/session_timestamp.parquet"
    assert (
        run(
            "channel-summary",
            sessions=sessions_path,
            times=timestamps_path,
            target=target,
        )
        == 0
    )
    assert_matches_sql(scan_table(spark, target), FIRST_LAST_CHANNELS, hostile_dir)


def test_summary_from_spec_file(spark, run, target, tmp_path):
    checks = [{"query": "SELECT count(*) FROM {stage}", "minimum": 2}]
    spec = tmp_path / "spec.json"
    spec.write_text(
        json.dumps(
            {
                "target": target,
                "keys": ["id"],
                "query": "FROM range(2)",
                "output_checks": checks,
            }
        )
    )
    assert run("summary", spec, "--dry-run") == 0
    assert not spark.catalog.tableExists(target)
    assert run("summary", spec) == 0
    assert as_multiset(scan_table(spark, target)) == as_multiset([(0,), (1,)])


def test_rebuild_rejects_empty_result(spark, run, target):
    assert run("rebuild", query="SELECT 1 AS one", target=target) == 0
    assert run("rebuild", query="SELECT 2 AS two WHERE false", target=target) == 1
    assert as_multiset(scan_table(spark, target)) == as_multiset([(1,)])


def test_report_writes_target_and_drops_workspace(spark, run, target, hostile_dir):
    databases_before = as_multiset(spark.sql("SHOW DATABASES"))
    assert (
        run("report", "name_gender_refresh", data_dir=hostile_dir, target=target) == 0
    )
    assert_matches_sql(scan_table(spark, target), CURRENT_LINES, hostile_dir)
    assert as_multiset(spark.sql("SHOW DATABASES")) == databases_before


def test_help_lists_report_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert re.search("nps_rolling_window +The trailing 7-day", capsys.readouterr().out)

"""Tests that streaming jobs produce the same tables as batch jobs, even when micro-batches crash and are replayed."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from quayside.channels import sql as channels_sql
from quayside.channels.visits import (
    merge_partial_visits,
    build_partial_visits_from_sessions,
    format_visit_report,
)
from quayside.forecasts import sql as forecasts_sql
from quayside.functions.layout import by_hash
from quayside.names import sql as names_sql
from quayside.nps import sql as nps_sql
from quayside.sources import tables as catalog
from quayside.sources.datasets import SCHEMAS, read_dataset
from quayside.sources.tables import create_literal_df, scan_table
from quayside.streaming import batches, downloads, sessions, sql, survey
from quayside.streaming.batches import (
    BATCH_ID,
    StreamConfig,
    append_batch,
    compact_batches,
    read_landing_stream,
)
from tests.support import assert_matches_sql, at, as_multiset, count_scanned_rows


class CrashBeforeCommit(StreamConfig):
    """Completes a micro-batch's writes, then fails before Spark commits it to the checkpoint."""

    def start(self, stream, process_batch, mode="append"):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return super().start(stream, process_and_crash, mode)


@pytest.fixture
def replay(hostile_spark, hostile_dir, workspace):
    """Run a job on the edge-case data in two increments, crashing and replaying each, and return its output tables."""

    def run(job, sources, outputs=("target",)):
        tables = [workspace.table(name) for name in outputs]
        splits = {
            source: read_dataset(hostile_spark, hostile_dir, source).randomSplit(
                [1.0, 1.0], 5
            )
            for source in sources
        }

        def run_stream(config_cls):
            streams = [
                read_landing_stream(
                    hostile_spark, workspace.path(source), SCHEMAS[source]
                )
                for source in sources
            ]
            job(
                *streams, *tables, config_cls(workspace.path("progress"))
            ).awaitTermination()

        for split_index in range(2):
            for source in sources:
                splits[source][split_index].write.mode("append").parquet(
                    workspace.path(source)
                )
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_stream(CrashBeforeCommit)
            run_stream(StreamConfig)
        return [scan_table(hostile_spark, table).drop(BATCH_ID) for table in tables]

    return run


@pytest.fixture
def standing(hostile_spark, hostile_dir):
    return read_dataset(hostile_spark, hostile_dir, "user_session_channel")


@pytest.fixture
def match(spark, workspace, target):
    """Land session and timestamp rows, run the matching job, and return the completed query."""

    def run_batch(session_rows, timestamp_rows):
        streams = []
        for source, rows in {
            "user_session_channel": session_rows,
            "session_timestamp": timestamp_rows,
        }.items():
            spark.createDataFrame(rows, SCHEMAS[source]).write.mode("append").parquet(
                workspace.path(source)
            )
            streams.append(
                read_landing_stream(spark, workspace.path(source), SCHEMAS[source])
            )
        query = sessions.match_sessions(
            *streams, target, StreamConfig(workspace.path("progress"))
        )
        query.awaitTermination()
        return query

    return run_batch


@pytest.fixture
def visit(spark, workspace, target):
    """Land timestamp rows, merge them into visits for the given sessions, and return the completed query."""

    def run_batch(session_rows, timestamp_rows):
        landing_dir = workspace.path("times")
        schema = SCHEMAS["session_timestamp"]
        sessions_df = spark.createDataFrame(
            session_rows, SCHEMAS["user_session_channel"]
        )
        spark.createDataFrame(timestamp_rows, schema).write.mode("append").parquet(
            landing_dir
        )
        config = StreamConfig(workspace.path("progress"))
        query = sessions.maintain_visits(
            sessions_df, read_landing_stream(spark, landing_dir, schema), target, config
        )
        query.awaitTermination()
        return query

    return run_batch


def test_daily_nps(replay, hostile_dir):
    [daily_df] = replay(survey.maintain_daily_nps, ["nps_responses"])
    assert_matches_sql(daily_df, nps_sql.DAILY_NPS_BY_COUNTS, hostile_dir)


def test_replica(replay, hostile_dir):
    [replica_df] = replay(survey.maintain_replica, ["nps_responses", "nps_source"])
    assert_matches_sql(
        replica_df.drop("from_source", "id_block"), nps_sql.REPLICA, hostile_dir
    )


def test_hourly_nps(replay, hostile_dir):
    hourly_df, quarantine_df = replay(
        survey.monitor_hourly_nps, ["nps_responses"], ["target", "set_aside"]
    )
    assert_matches_sql(hourly_df.drop("scored", "votes"), sql.HOURLY_NPS, hostile_dir)
    late_or_undated_sql = """
        SELECT DISTINCT id, created_at, score, received_at FROM nps_responses
        WHERE created_at IS NULL OR received_at > created_at + INTERVAL 24 HOUR"""
    assert_matches_sql(
        quarantine_df.select(*survey.DELIVERY_COLUMNS), late_or_undated_sql, hostile_dir
    )


def test_forecasts(replay, hostile_dir):
    forecasts_df, quarantine_df = replay(
        downloads.maintain_forecasts, ["forecast_responses"], ["target", "quarantine"]
    )
    columns = [
        *forecasts_sql.FORECAST_COLUMNS.split(", "),
        "created_date",
        "response_id",
    ]
    assert_matches_sql(forecasts_df.select(*columns), sql.LATEST_FORECASTS, hostile_dir)
    invalid_responses_sql = f"SELECT response_id, body FROM ({forecasts_sql.REPLIES}) WHERE verdict NOT IN ('ok', 'no_days')"
    assert_matches_sql(
        quarantine_df.select("response_id", "body"), invalid_responses_sql, hostile_dir
    )


def test_name_files(replay, hostile_dir):
    lines_df, quarantine_df = replay(
        downloads.ingest_name_files, ["name_gender_files"], ["target", "quarantine"]
    )
    assert_matches_sql(lines_df, names_sql.VALID_LINES, hostile_dir)
    malformed_or_failed_sql = f"""
        SELECT file_id, line_no FROM ({names_sql.MALFORMED_LINES}) UNION ALL
        SELECT file_id, NULL FROM name_gender_files WHERE http_status IS DISTINCT FROM 200 OR body IS NULL"""
    assert_matches_sql(
        quarantine_df.select("file_id", "line_no"), malformed_or_failed_sql, hostile_dir
    )


def test_session_matches(replay, hostile_dir):
    [matches_df] = replay(
        sessions.match_sessions, ["user_session_channel", "session_timestamp"]
    )
    assert_matches_sql(matches_df, sql.MATCHED_SESSIONS, hostile_dir)


def test_sessions_match_exactly_once_with_nulls_duplicates_and_empty_batches(
    spark, target, match
):
    early_ts = at("2024-01-01 09:00")
    late_ts = at("2024-01-01 10:00")
    old_rows = [(None, "a", None), (1, "", "ads")]
    new_rows = [(2, "a", "mail"), (3, "b", None)]
    match([(1, None, "ads")], [(None, early_ts), ("a", None)])
    assert scan_table(spark, target).isEmpty()
    match(old_rows * 2, [("a", early_ts), ("b", early_ts)] * 2)
    match(old_rows + new_rows, [("a", early_ts), ("a", late_ts), (None, late_ts)])
    match([], [("", late_ts)])
    expected = [
        (*row, ts) for row in (old_rows[0], new_rows[0]) for ts in (early_ts, late_ts)
    ]
    assert as_multiset(scan_table(spark, target).drop(BATCH_ID)) == as_multiset(
        [*expected, (*new_rows[1], early_ts), (*old_rows[1], late_ts)]
    )


def test_session_matching_avoids_redundant_scans(spark, match):
    def rows_scanned_per_session(user_ids):
        timestamp_rows = [(str(user_id), at("2024-01-01")) for user_id in user_ids]
        return count_scanned_rows(
            spark,
            match(
                [(user_id, str(user_id), "ads") for user_id in user_ids], timestamp_rows
            ).runId,
        ) / len(user_ids)

    # Both rows of a session are flagged, joined and stored, and its timestamp is counted for skew detection.
    assert 0 < rows_scanned_per_session(range(100)) <= 7
    # Ledger lookups add two stored rows, plus one scan of the batch for its partitions and one for its IDs.
    assert rows_scanned_per_session(range(100, 200)) <= 13


def test_visits(replay, standing, hostile_dir):
    [visits_df] = replay(
        partial(sessions.maintain_visits, standing), ["session_timestamp"]
    )
    assert_matches_sql(format_visit_report(visits_df), channels_sql.VISITS, hostile_dir)


def test_late_event_merges_visits_across_month_boundary(spark, workspace, target):
    sessions_df = spark.createDataFrame(
        [(1, name, name) for name in "abc"], SCHEMAS["user_session_channel"]
    )
    landing_dir = workspace.path("times")
    schema = SCHEMAS["session_timestamp"]
    first_ts = at("2024-01-31 23:40")
    middle_ts = at("2024-02-01 00:10")
    last_ts = at("2024-02-01 00:40")

    def run_batch(*timestamp_rows):
        spark.createDataFrame(timestamp_rows, schema).write.mode("append").parquet(
            landing_dir
        )
        config = StreamConfig(workspace.path("progress"))
        sessions.maintain_visits(
            sessions_df, read_landing_stream(spark, landing_dir, schema), target, config
        ).awaitTermination()
        return as_multiset(format_visit_report(scan_table(spark, target)))

    assert len(run_batch(("a", first_ts), ("c", last_ts))) == 2
    assert run_batch(("b", middle_ts), ("a", first_ts)) == as_multiset(
        [(1, first_ts, last_ts, 3, "a", "c")]
    )
    assert run_batch(("b", middle_ts)) == as_multiset(
        [(1, first_ts, last_ts, 3, "a", "c")]
    )


def test_visits_are_written_once_per_batch(spark, workspace, target, monkeypatch):
    sessions_df = spark.createDataFrame(
        [(1, "a", "ads")], SCHEMAS["user_session_channel"]
    )
    landing_dir = workspace.path("times")
    schema = SCHEMAS["session_timestamp"]
    original_insert = catalog.insert_rows
    written_tables = []

    def spy_insert(df, table, **options):
        written_tables.append(table)
        original_insert(df, table, **options)

    monkeypatch.setattr(catalog, "insert_rows", spy_insert)
    timestamps = [at("2024-01-31 23:50"), at("2024-02-01 00:20")]
    for ts in timestamps:
        spark.createDataFrame([("a", ts)], schema).write.mode("append").parquet(
            landing_dir
        )
        config = StreamConfig(workspace.path("progress"))
        sessions.maintain_visits(
            sessions_df, read_landing_stream(spark, landing_dir, schema), target, config
        ).awaitTermination()
    assert as_multiset(format_visit_report(scan_table(spark, target))) == as_multiset(
        [(1, *timestamps, 2, "ads", "ads")]
    )
    assert len(written_tables) == len(timestamps)


def test_visit_updates_avoid_redundant_scans(spark, visit):
    def rows_scanned_per_event(ts):
        user_ids = range(100)
        query = visit(
            [(user_id, str(user_id), "ads") for user_id in user_ids],
            [(str(user_id), ts) for user_id in user_ids],
        )
        return count_scanned_rows(spark, query.runId) / len(user_ids)

    # Each event is stored, aggregated by period, counted for skew detection, used to filter sessions, and joined.
    assert 0 < rows_scanned_per_event(at("2024-01-15 09:00")) <= 5
    # Existing state adds three scans: the batch for its dates, prior events on those dates, and the stored visits.
    assert rows_scanned_per_event(at("2024-01-15 09:10")) <= 8


def test_visits_ignore_nulls_and_duplicates_but_merge_late_events_across_months(
    spark, target, visit
):
    session_rows = [
        (1, "a", "ads"),
        (1, "a", "ads"),
        (None, "a", "ads"),
        (2, "a", None),
        (3, None, "ads"),
    ]
    january_ts = at("2024-01-31 23:40")
    february_ts = at("2024-02-01 00:10")
    visit(session_rows, [(None, february_ts), ("a", None)])
    assert scan_table(spark, target).isEmpty()
    visit(
        session_rows, [("a", february_ts), ("a", february_ts), ("unknown", february_ts)]
    )
    files_before = scan_table(spark, target).inputFiles()
    visit(session_rows, [("a", february_ts)])
    assert scan_table(spark, target).inputFiles() == files_before
    visit(session_rows, [("a", january_ts)])
    assert as_multiset(format_visit_report(scan_table(spark, target))) == as_multiset(
        [(1, january_ts, february_ts, 2, "ads", "ads")]
    )


def test_skewed_and_non_skewed_sessions_are_deduplicated(spark):
    sessions_df = spark.createDataFrame(
        [(1, "busy", "ads"), (2, "lone", "mail")] * 3, SCHEMAS["user_session_channel"]
    )
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS ts"
    timestamps_df = spark.range(601).selectExpr(
        "if(id = 0, 'lone', 'busy') AS sessionid", ts_expr
    )
    assert as_multiset(
        merge_partial_visits(
            build_partial_visits_from_sessions(sessions_df, timestamps_df)
        ).select("userid", "touch_count")
    ) == as_multiset([(1, 600), (2, 1)])


def test_compaction_preserves_rows_and_keeps_last_batch_replayable(spark, target):
    for batch_id in range(4):
        append_batch(spark.range(batch_id + 1), target, batch_id)
    rows_before = as_multiset(scan_table(spark, target).drop(BATCH_ID))
    compact_batches(spark, target, "id")
    append_batch(spark.range(4), target, 3)
    assert as_multiset(scan_table(spark, target).drop(BATCH_ID)) == rows_before
    assert as_multiset(spark.sql(f"SHOW PARTITIONS {target}")) == as_multiset(
        [("batch_id=2",), ("batch_id=3",)]
    )


def test_new_checkpoint_does_not_overwrite_existing_batches(spark, target):
    for batch_id in range(2):
        append_batch(spark.range(2), target, batch_id)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        append_batch(spark.range(0), target, 0)
    assert scan_table(spark, target).count() == 4


def test_running_stream_reads_its_own_earlier_batches(spark, workspace, target):
    landing_dir = workspace.path("responses")
    schema = SCHEMAS["nps_responses"]
    for response_id, score in [(1, 10), (1, 10), (2, 0), (3, 0)]:
        response = (
            response_id,
            "2024-01-01 09:30:00",
            score,
            None,
            "2024-01-01 09:31:00",
            None,
        )
        create_literal_df(spark, [response], schema).write.mode("append").parquet(
            landing_dir
        )
    response_stream = read_landing_stream(spark, landing_dir, schema, bytes_per_batch=1)
    config = StreamConfig(workspace.path("progress"), interval="10 milliseconds")
    query = survey.monitor_hourly_nps(
        response_stream, target, workspace.table("set_aside"), config
    )
    query.processAllAvailable()
    query.stop()
    assert as_multiset(
        scan_table(spark, target).select("on_time_rows", "nps", BATCH_ID)
    ) == as_multiset([(3, -1 / 3, 3)])


def test_batches_and_ledgers_are_compacted_periodically(
    spark, workspace, target, monkeypatch
):
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    ledger_table = workspace.table("ledger")
    layout = by_hash("id", 1)
    for batch_id in [0, 1, 2, 3, 3, 4, 4]:
        append_batch(spark.range(batch_id, batch_id + 1), target, batch_id)
        batches.append_to_ledger(
            spark.range(batch_id, batch_id + 1), ledger_table, layout, batch_id
        )
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(0, 3), (1, 3), (2, 3), (3, 3), (4, 4)]
    )
    assert as_multiset(scan_table(spark, ledger_table)) == as_multiset(
        (i, i, 0) for i in range(5)
    )
    assert len(scan_table(spark, ledger_table).inputFiles()) == 2


def test_single_row_batch_reads_one_ledger_partition(spark, target):
    batches.append_to_ledger(spark.range(200), target, by_hash("id"), 0)
    scanned_files_df = (
        batches.read_ledger_blocks(spark.range(1), target, by_hash("id"))
        .select("_metadata.file_path")
        .distinct()
    )
    assert (scanned_files_df.count(), len(scan_table(spark, target).inputFiles())) == (
        1,
        16,
    )


@pytest.mark.parametrize(
    ("job", "files"),
    [(sessions.maintain_visits, 6), (sessions.maintain_channel_summary, 16)],
)
def test_single_late_event_rewrites_one_file(spark, workspace, target, job, files):
    sessions_df = spark.range(200).selectExpr(
        "id AS userid", "string(id) AS sessionid", "'ads' AS channel"
    )
    landing_dir = workspace.path("times")
    schema = SCHEMAS["session_timestamp"]

    def run_batch(timestamp_rows):
        spark.createDataFrame(timestamp_rows, schema).write.mode("append").parquet(
            landing_dir
        )
        job(
            sessions_df,
            read_landing_stream(spark, landing_dir, schema),
            target,
            StreamConfig(workspace.path("run")),
        ).awaitTermination()
        return set(scan_table(spark, target).inputFiles())

    files_before = run_batch(
        [(str(user_id), at(f"2024-{user_id % 6 + 1:02}-15")) for user_id in range(200)]
    )
    files_after = run_batch([("0", at("2024-01-15 00:10"))])
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (files, 1, 1)
    assert scan_table(spark, target).count() == 200
    assert scan_table(spark, target).filter("userid = 0").first().last_ts == at(
        "2024-01-15 00:10"
    )

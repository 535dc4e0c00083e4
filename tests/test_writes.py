"""Tests that each write mode produces the expected table and loses no data on errors or crashes."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from quayside.functions.layout import by_hash, by_id_block, by_value
from quayside.plans import staging, writes
from quayside.plans.checks import CheckFailedError
from quayside.sources import tables
from quayside.sources.tables import create_literal_df, scan_table
from quayside.streaming.batches import append_batch
from tests.support import (
    SimulatedCrash,
    as_multiset,
    with_failing_task,
    local_path,
    stop_at,
    list_table_names,
)

SCHEMA = "key INT, value STRING"
OLD_ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
NEW_ROWS = [(2, "x"), (3, "y")]

WRITE_MODES = {
    "refresh": (writes.full_refresh, NEW_ROWS),
    "swap": (writes.replace_table, NEW_ROWS),
    "upsert": (
        lambda df, target: writes.upsert(df, target, ["key"]),
        [*OLD_ROWS[:2], OLD_ROWS[3], *NEW_ROWS],
    ),
    "merge": (
        lambda df, target: writes.merge_newest(df, target, ["key"], "value"),
        [OLD_ROWS[0], OLD_ROWS[3], *NEW_ROWS],
    ),
    "append": (
        lambda df, target: writes.append_with_defaults(df, target, {}),
        OLD_ROWS + NEW_ROWS,
    ),
}


@pytest.fixture
def new(spark):
    return create_literal_df(spark, NEW_ROWS, SCHEMA)


@pytest.fixture
def filled(spark, workspace):
    return workspace.copy_of(create_literal_df(spark, OLD_ROWS, SCHEMA), "target")


@pytest.fixture
def by_day(spark, workspace):
    rows = [
        ("one", date(2024, 1, 1)),
        ("two", date(2024, 1, 2)),
        ("three", date(2024, 1, 3)),
        ("undated", None),
    ]
    return workspace.copy_of(
        create_literal_df(spark, rows, "value STRING, day DATE"),
        "target",
        partition_by="day",
    )


def make_second_day_df(spark):
    return create_literal_df(
        spark, [("new", date(2024, 1, 2))], "value STRING, day DATE"
    )


def values(spark, table):
    return sorted(row.value for row in scan_table(spark, table).collect())


@pytest.mark.parametrize("mode", WRITE_MODES)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, workspace, filled, new, mode
):
    write, expected = WRITE_MODES[mode]
    with pytest.raises(SparkRuntimeException):
        write(with_failing_task(new), filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(OLD_ROWS)
    assert list_table_names(spark, workspace) == ["target"]

    write(new, filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(expected)
    assert list_table_names(spark, workspace) == ["target"]


@pytest.mark.parametrize("mode", WRITE_MODES)
def test_missing_target_is_created(spark, target, new, mode):
    WRITE_MODES[mode][0](new, target)
    assert as_multiset(scan_table(spark, target)) == as_multiset(NEW_ROWS)


@pytest.mark.parametrize("statement", [1, 2, 3, 4])
def test_upsert_can_be_retried_after_crash_at_any_statement(
    spark, workspace, filled, new, statement
):
    write, expected = WRITE_MODES["upsert"]
    with pytest.raises(SimulatedCrash), stop_at(statement):
        write(new, filled)
    write(new, filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(expected)
    assert list_table_names(spark, workspace) == ["target"]


@pytest.mark.parametrize(
    "append",
    [
        lambda df, target: writes.append_with_defaults(df, target, {}),
        lambda df, target: writes.replace_by_key(df, target, df),
        lambda df, target: append_batch(df, target, df.first().id),
    ],
)
def test_append_does_not_commit_orphaned_task_output(spark, workspace, target, append):
    append(spark.range(1, numPartitions=1), target)
    table_dir, [data_file] = (
        local_path(workspace.path("tables/target")),
        scan_table(spark, target).inputFiles(),
    )
    orphan_path = (
        table_dir
        / "_temporary/0/task_202401010000_0001_m_000000"
        / local_path(data_file).relative_to(table_dir)
    )
    orphan_path.parent.mkdir(parents=True)
    orphan_path.with_name("part-killed.parquet").write_bytes(
        local_path(data_file).read_bytes()
    )

    append(spark.newSession().range(1, 2), target)
    assert as_multiset(scan_table(spark, target).select("id")) == as_multiset(
        [(0,), (1,)]
    )


def test_failed_swap_restores_original_table(spark, workspace, filled):
    with pytest.raises(AnalysisException):
        staging.swap_table(spark, workspace.table("vanished_stage"), filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(OLD_ROWS)
    assert list_table_names(spark, workspace) == ["target"]


def test_recovery_restores_backup_over_empty_table_created_after_crash(
    spark, filled, new
):
    with pytest.raises(SimulatedCrash), stop_at(2):
        writes.replace_table(new, filled)
    tables.create_table(spark, filled, SCHEMA)
    staging.recover_table(spark, filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(OLD_ROWS)


def test_directory_renamed_without_catalog_update_is_restored(spark, filled):
    table_dir = local_path(tables.get_table_location(spark, filled))
    table_dir.rename(table_dir.with_name("target__backup"))
    staging._restore_moved_folder(spark, filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(OLD_ROWS)


def test_recovery_ignores_tables_with_similar_names(spark, workspace, filled, new):
    unrelated_tables = [
        "target__backup_of_mine",
        "target__notes",
        "target__stage_of_life",
    ]
    for name in unrelated_tables:
        workspace.copy_of(new, name)
    staging.recover_table(spark, filled)
    assert list_table_names(spark, workspace) == ["target", *unrelated_tables]


def test_refresh_preserves_schema_and_swap_replaces_it(spark, filled, new):
    writes.full_refresh(
        new.select(F.col("key").cast("long").alias("other"), "value"), filled
    )
    assert scan_table(spark, filled).dtypes == new.dtypes
    writes.replace_table(new.select("value"), filled)
    assert scan_table(spark, filled).columns == ["value"]


def test_empty_input(spark, filled, new):
    writes.upsert(new.limit(0), filled, ["key"])
    with pytest.raises(CheckFailedError):
        writes.replace_table(new.limit(0), filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(OLD_ROWS)
    writes.full_refresh(new.limit(0), filled)
    assert scan_table(spark, filled).isEmpty()


def test_seeding_skips_existing_table(spark, filled, new):
    writes.seed_table(new, filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(OLD_ROWS)


def test_append_resolves_columns_by_name_and_fills_defaults(spark, target, new):
    tables.create_table(
        spark, target, "loaded INT, value STRING, source STRING DEFAULT 'api', key INT"
    )
    writes.append_with_defaults(new, target, {"loaded": F.lit(7), "key": F.lit(0)})
    assert as_multiset(scan_table(spark, target)) == as_multiset(
        [(7, "x", "api", 2), (7, "y", "api", 3)]
    )


@pytest.mark.parametrize(
    "write",
    [
        lambda df, target: writes.replace_partitions(df, target, "day"),
        lambda df, target: writes.upsert(df, target, ["day"]),
    ],
)
def test_only_affected_partitions_are_rewritten(spark, by_day, write):
    files_before = set(scan_table(spark, by_day).inputFiles())
    write(make_second_day_df(spark), by_day)
    write(make_second_day_df(spark).limit(0), by_day)
    assert values(spark, by_day) == ["new", "one", "three", "undated"]
    assert files_before - set(scan_table(spark, by_day).inputFiles()) == {
        path for path in files_before if "2024-01-02" in path
    }


@pytest.mark.parametrize(
    ("null_safe", "undated"), [(False, ["later", "undated"]), (True, ["later"])]
)
def test_upsert_into_null_partition_respects_null_safe_flag(
    spark, by_day, null_safe, undated
):
    writes.upsert(
        create_literal_df(spark, [("later", None)], "value STRING, day DATE"),
        by_day,
        ["day"],
        null_safe,
    )
    assert values(spark, by_day) == sorted(["one", "two", "three", *undated])


def test_upsert_on_non_partition_key_preserves_partitioning(spark, by_day):
    writes.upsert(
        create_literal_df(spark, [("one", date(2024, 1, 9))], "value STRING, day DATE"),
        by_day,
        ["value"],
    )
    assert as_multiset(
        scan_table(spark, by_day).filter("value = 'one'")
    ) == as_multiset([("one", date(2024, 1, 9))])
    assert tables.partition_columns(spark, by_day) == ["day"]


@pytest.mark.parametrize(
    "write",
    [writes.full_refresh, lambda df, target: writes.upsert(df, target, ["day"])],
)
def test_partition_column_is_accepted_in_any_position(spark, by_day, write):
    write(
        make_second_day_df(spark).select(
            "day", F.col("value").alias("bound_by_position")
        ),
        by_day,
    )
    assert as_multiset(
        scan_table(spark, by_day).filter("day = '2024-01-02'")
    ) == as_multiset(make_second_day_df(spark))


def test_empty_string_does_not_overwrite_null_partition(spark, workspace):
    target = workspace.copy_of(
        create_literal_df(spark, [(1, None), (2, "b")], SCHEMA),
        "target",
        partition_by="value",
    )
    writes.upsert(create_literal_df(spark, [(3, "")], SCHEMA), target, ["key", "value"])
    assert sorted(row.key for row in scan_table(spark, target).collect()) == [1, 2, 3]


def test_upsert_into_hourly_partition_preserves_other_keys(hostile_spark, workspace):
    schema = "key INT, hour TIMESTAMP_NTZ"
    hour = "2024-03-10 02:00:00"
    target = workspace.copy_of(
        create_literal_df(hostile_spark, [(1, hour)], schema),
        "target",
        partition_by="hour",
    )
    writes.upsert(
        create_literal_df(hostile_spark, [(2, hour)], schema), target, ["key", "hour"]
    )
    assert sorted(row.key for row in scan_table(hostile_spark, target).collect()) == [
        1,
        2,
    ]


def test_unqualified_table_name_resolves_to_current_database(spark, workspace, by_day):
    session = spark.newSession()
    session.catalog.setCurrentDatabase(workspace.database)
    writes.upsert(make_second_day_df(session), "Target", ["day"])
    assert values(spark, by_day) == ["new", "one", "three", "undated"]


@pytest.mark.parametrize("step", ["_drop_partitions", "add_files", "_move_arrivals"])
def test_recovery_completes_interrupted_partition_move(
    spark, workspace, monkeypatch, step
):
    def crash(*_):
        raise SimulatedCrash

    target = workspace.copy_of(
        create_literal_df(spark, OLD_ROWS, SCHEMA), "by_key", "key"
    )
    with pytest.raises(SimulatedCrash), monkeypatch.context() as patched:
        patched.setattr(staging, step, crash)
        writes.replace_partitions_by_move(
            create_literal_df(spark, NEW_ROWS, SCHEMA), target, "key", [2, 3, None]
        )
    staging.recover_table(spark, target)
    assert as_multiset(scan_table(spark, target).select("key", "value")) == as_multiset(
        [*OLD_ROWS[:2], *NEW_ROWS]
    )


def test_recovery_completes_interrupted_partition_overwrite(
    spark, workspace, by_day, monkeypatch
):
    original_insert = tables.insert_rows

    def crash_during_overwrite(df, table, overwrite=False):
        if overwrite:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = '2024-01-02')")
            raise SimulatedCrash
        original_insert(df, table)

    with pytest.raises(SimulatedCrash), monkeypatch.context() as patched:
        patched.setattr(tables, "insert_rows", crash_during_overwrite)
        writes.replace_partitions(
            make_second_day_df(spark),
            by_day,
            "day",
            clear=[date(2024, 1, 2), date(2024, 1, 3)],
        )
    staging.recover_table(spark, by_day)
    assert values(spark, by_day) == ["new", "one", "undated"]
    assert list_table_names(spark, workspace) == ["target"]


def test_replace_partitions_rejects_unpartitioned_table(filled, new):
    with pytest.raises(ValueError, match="not partitioned"):
        writes.replace_partitions(new, filled, "key")


def test_sql_injection_in_table_name_is_rejected(new):
    with pytest.raises(ValueError, match="plain table name"):
        writes.full_refresh(new, "t; DROP TABLE other")


@pytest.mark.parametrize(
    "layout", [None, by_value("key"), by_id_block("key", 2), by_hash("key")], ids=str
)
def test_merge_deduplicates_existing_and_appended_rows_in_every_layout(
    spark, filled, new, layout
):
    expected = as_multiset([OLD_ROWS[0], OLD_ROWS[3], *NEW_ROWS])
    writes.merge_newest(new, filled, ["key"], "value", layout=layout)
    assert as_multiset(scan_table(spark, filled).select("key", "value")) == expected
    writes.append_with_defaults(
        create_literal_df(spark, OLD_ROWS[:1], SCHEMA), filled, {}
    )
    assert scan_table(spark, filled).count() == 5
    writes.merge_newest(new, filled, ["key"], "value")
    assert as_multiset(scan_table(spark, filled).select("key", "value")) == expected


def test_merge_deduplicates_unaffected_partitions_of_externally_created_table(
    spark, workspace, new
):
    target = workspace.copy_of(
        create_literal_df(spark, OLD_ROWS, SCHEMA), "target", partition_by="key"
    )
    writes.merge_newest(new, target, ["key"], "value")
    assert values(spark, target) == ["a", "c", "x", "y"]


@pytest.mark.parametrize(
    "write", [writes.upsert, partial(writes.merge_newest, order_by="value")]
)
def test_layout_is_preserved_and_single_row_update_rewrites_one_file(
    spark, filled, new, write
):
    write(new, filled, ["key"], layout=by_id_block("key", 2))
    files_before = set(scan_table(spark, filled).inputFiles())
    write(create_literal_df(spark, [(3, "z")], SCHEMA), filled, ["key"])
    [replaced_file] = files_before - set(scan_table(spark, filled).inputFiles())
    assert len(files_before) == 3 and "key_block=1" in replaced_file
    assert values(spark, filled)[-3:] == ["c", "x", "z"]

    writes.full_refresh(new, filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(
        [(2, "x", 1), (3, "y", 1)]
    )


@pytest.mark.parametrize(
    "append",
    [
        WRITE_MODES["append"][0],
        lambda df, target: writes.replace_by_key(df, target, df.select("key").limit(0)),
    ],
)
def test_failed_append_adds_no_rows_with_v2_output_committer(spark, filled, append):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.algorithm.version", 2)
    with pytest.raises(SparkRuntimeException):
        append(
            with_failing_task(
                session.range(32, numPartitions=32).selectExpr(
                    "int(id) AS key", "'new' AS value"
                )
            ),
            filled,
        )
    assert as_multiset(scan_table(spark, filled)) == as_multiset(OLD_ROWS)


def test_append_interrupted_during_file_move_is_recovered_exactly_once(
    spark, workspace, filled, new
):
    with pytest.raises(SimulatedCrash), stop_at(2):
        writes.append_with_defaults(new, filled, {})
    staging.recover_table(spark, filled)
    assert as_multiset(scan_table(spark, filled)) == as_multiset(OLD_ROWS + NEW_ROWS)
    assert list_table_names(spark, workspace) == ["target"]


def test_external_table_rejects_upsert_but_allows_append_in_place(
    spark, workspace, target, new
):
    new.write.saveAsTable(target, path=workspace.path("outside"))
    with pytest.raises(ValueError, match="external"):
        writes.upsert(new, target, ["key"])
    writes.append_with_defaults(new, target, {})
    assert (
        as_multiset(spark.read.parquet(workspace.path("outside")))
        == as_multiset(scan_table(spark, target))
        == as_multiset(NEW_ROWS * 2)
    )

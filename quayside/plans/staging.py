"""Publish through a staging table, so that a failed or interrupted run never loses published data.

Parquet tables have no transactions, and overwriting one in place destroys it if the write fails. New rows are
therefore staged first, and the target changes only after that write completes. The helper tables of a
target ``t`` are ``t__stage_<id>``, ``t__backup``, ``t__pending`` and ``t__arriving``. Their names tell
:func:`recover_table` how far an interrupted run got. Concurrent writes to the same target are not supported.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import resolve_hadoop_path
from quayside.sources import tables

log = logging.getLogger(__name__)

STAGE = "__stage_"
BACKUP = "__backup"
PENDING = "__pending"
ARRIVING = "__arriving"
_APP_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_EMPTIED = "quayside.emptied_partitions"
_EXCHANGED = "quayside.exchanged_partitions"


@contextmanager
def staged(
    rows: DataFrame,
    target: str,
    create_fn: Callable[[str], object] | None = None,
    insert_fn: Callable[[DataFrame, str], None] | None = None,
) -> Iterator[str]:
    """Write ``rows`` to a new staging table for ``target``, yield its name, and drop it unless it was published.

    ``create_fn`` creates the empty table given its name, and ``insert_fn`` inserts by column position. The schema
    defaults to that of ``rows``. The table is registered in the catalog before any files are written, so an
    interrupted run leaves no orphaned files.
    """
    spark = rows.sparkSession
    stage = f"{target}{STAGE}{uuid4().hex[:8]}"
    if create_fn:
        create_fn(stage)
    else:
        tables.create_table(spark, stage, rows.schema)
    try:
        (insert_fn or tables.insert_rows)(rows, stage)
        yield stage
    finally:
        tables.drop_table(spark, stage)


@contextmanager
def staged_like_target(rows: DataFrame, target: str) -> Iterator[str]:
    """Insert ``rows`` by column position into a staging table with the target's schema, and yield its name."""
    spark = rows.sparkSession
    rows = tables.move_partition_columns_last(rows, target)
    schema = spark.table(target).schema
    with staged(
        rows, target, lambda name: tables.create_table(spark, name, schema)
    ) as stage:
        yield stage


def swap_table(spark: SparkSession, stage: str, target: str) -> None:
    """Rename ``stage`` to ``target``, which need not exist. On failure, the previous target is restored.

    The table is briefly unavailable between the two renames. External targets are rejected, because the new
    table would have a different location, and readers of the old location would stop seeing updates.
    """
    if not spark.catalog.tableExists(target):
        tables.rename_table(spark, stage, target)
        return
    if tables.describe_table(spark, target).is_external:
        raise ValueError(
            f"{target} is external and cannot be replaced as a whole: give its database the location"
        )
    tables.rename_table(spark, target, target + BACKUP)
    try:
        tables.rename_table(spark, stage, target)
    finally:
        _restore_or_drop_backup(spark, target)


def swap_partitions(
    spark: SparkSession, stage: str, target: str, clear: Collection[object] = ()
) -> None:
    """Overwrite the target partitions present in ``stage``, and drop any others listed in ``clear``.

    Files in all other partitions are untouched. Partitions are swapped one at a time, so the staging table is
    first marked as pending, which lets :func:`recover_table` reapply it after an interruption.
    """
    if clear:
        [partition_col] = tables.partition_columns(spark, target)
        staged_values = get_partition_values(spark.table(stage), partition_col)
        to_drop_json = json.dumps(
            [str(value) for value in clear if value not in staged_values]
        )
        tables.set_table_properties(spark, stage, {_EMPTIED: to_drop_json})
    tables.rename_table(spark, stage, target + PENDING)
    _apply_pending_swap(spark, target)


def swap_partition_files(
    spark: SparkSession, stage: str, target: str, values: Collection[object]
) -> None:
    """Drop the listed partitions of a managed target and move in the files of ``stage``, which has the same layout.

    The staging table is first marked as pending, so :func:`recover_table` can finish an interrupted swap.
    """
    to_replace_json = json.dumps(
        [None if value is None else str(value) for value in values]
    )
    tables.set_table_properties(spark, stage, {_EXCHANGED: to_replace_json})
    tables.rename_table(spark, stage, target + PENDING)
    _apply_pending_swap(spark, target)


def add_files(spark: SparkSession, stage: str, target: str) -> None:
    """Append to the target by moving in the files of ``stage``, which has the same layout.

    Existing files are untouched. The staging table is first renamed with the ``__arriving`` suffix, so
    :func:`recover_table` can move the remaining files after an interruption.
    """
    tables.rename_table(spark, stage, target + ARRIVING)
    _move_arrivals(spark, target)


def get_partition_values(rows: DataFrame, partition_col: str) -> list[object]:
    """Collect the distinct values of a partition column. The result is no larger than a catalog partition listing."""
    return [row[0] for row in rows.select(partition_col).distinct().collect()]


def filter_partitions(
    rows: DataFrame, partition_col: str, values: Collection[object]
) -> DataFrame:
    """Filter to the given partitions, allowing partition pruning. Spark writes empty strings to the null partition."""
    in_values = F.col(partition_col).isin(
        [value for value in values if value is not None]
    )
    return rows.filter(
        in_values | F.col(partition_col).isNull()
        if None in values or "" in values
        else in_values
    )


def recover_table(spark: SparkSession, target: str) -> None:
    """Roll back or complete an interrupted write to ``target``. Called at the start of every write."""
    # An append commits everything in its temporary directory, including completed tasks from a killed run. The
    # directory is named after this Hadoop setting, which is 0 for every run unless the session sets its own ID.
    if spark.conf.get(_APP_ATTEMPT_ID_KEY, None) is None:
        spark.conf.set(_APP_ATTEMPT_ID_KEY, uuid4().int % 1_000_000_000 + 1)
    if spark.conf.get(
        "spark.sql.catalogImplementation"
    ) == "hive" and spark.catalog.tableExists(target):
        _restore_moved_folder(spark, target)
    for table in tables.list_tables_with_prefix(spark, target + "__"):
        if table == target + BACKUP:
            # A setup script may have recreated the missing target as an empty table. Restore the backup
            # in that case too, since rolling back an incomplete run is always safe.
            if (
                spark.catalog.tableExists(target)
                and tables.scan_table(spark, target).isEmpty()
            ):
                tables.drop_table(spark, target)
            _restore_or_drop_backup(spark, target)
        elif table == target + PENDING:
            _apply_pending_swap(spark, target)
        elif table == target + ARRIVING:
            _move_arrivals(spark, target)
        elif re.fullmatch(rf"{STAGE}[0-9a-f]{{8}}", table.removeprefix(target)):
            tables.drop_table(spark, table)
        else:
            continue
        log.warning("Recovered from %s, left by a stopped run", table)


def _restore_moved_folder(spark: SparkSession, target: str) -> None:
    """Restore the target's files if an embedded metastore was killed after moving them to the backup location.

    In that case the rename was never committed, and the target would read as empty.
    """
    location = tables.get_table_location(spark, target)
    (fs, target_path), (_, backup_path) = resolve_hadoop_path(
        spark, location
    ), resolve_hadoop_path(spark, location + BACKUP)
    if (
        fs.exists(backup_path)
        and not fs.exists(target_path)
        and not spark.catalog.tableExists(target + BACKUP)
    ):
        if not fs.rename(backup_path, target_path):
            raise OSError(
                f"Could not move the files of {target} back from {location}{BACKUP}"
            )
        log.warning("Restored the files of %s, moved by a stopped run", target)


def _restore_or_drop_backup(spark: SparkSession, target: str) -> None:
    if spark.catalog.tableExists(target):
        tables.drop_table(spark, target + BACKUP)
    else:
        tables.rename_table(spark, target + BACKUP, target)


def _move_arrivals(spark: SparkSession, target: str) -> None:
    metadata = tables.describe_table(spark, target)
    fs, target_path = resolve_hadoop_path(spark, metadata.folder)

    def move_data_files(source, destination) -> None:
        fs.mkdirs(destination)
        for entry in fs.listStatus(source):
            name = entry.getPath().getName()
            if entry.isDirectory() and "=" in name:
                move_data_files(entry.getPath(), destination.suffix(f"/{name}"))
            elif name.startswith("part-") and not fs.rename(
                entry.getPath(), destination.suffix(f"/{name}")
            ):
                raise OSError(f"Could not move {name} into {target}")

    move_data_files(
        resolve_hadoop_path(spark, tables.get_table_location(spark, target + ARRIVING))[
            1
        ],
        target_path,
    )
    if metadata.partition_columns:
        spark.sql(f"MSCK REPAIR TABLE {target} ADD PARTITIONS")
    tables.drop_table(spark, target + ARRIVING)
    spark.catalog.refreshTable(target)


def _apply_pending_swap(spark: SparkSession, target: str) -> None:
    pending_table = target + PENDING
    properties = tables.describe_table(spark, pending_table).properties
    if _EXCHANGED in properties:
        _drop_partitions(spark, target, json.loads(properties[_EXCHANGED]))
        add_files(spark, pending_table, target)
        return
    # Use a separate session so that the overwrite mode neither leaks into other jobs nor gets reset by them.
    write_session = spark.newSession()
    for conf_key, value in spark.conf.getAll.items():
        if write_session.conf.isModifiable(conf_key):
            write_session.conf.set(conf_key, value)
    write_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    write_session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    tables.insert_rows(write_session.table(pending_table), target, overwrite=True)

    _drop_partitions(spark, target, json.loads(properties.get(_EMPTIED, "[]")))
    tables.drop_table(spark, pending_table)
    spark.catalog.refreshTable(target)


def _drop_partitions(
    spark: SparkSession, target: str, values: Collection[str | None]
) -> None:
    for value in values:
        [partition_col] = tables.partition_columns(spark, target)
        literal = "NULL" if value is None else "{value}"
        spark.sql(
            f"ALTER TABLE {target} DROP IF EXISTS PARTITION (`{partition_col}` = {literal})",
            value=value,
        )

"""Write modes for persisted tables.

Every mode first recovers from an interrupted run, creates the target if it is missing, and leaves the target
unchanged if computing or writing the new rows fails.

Keyed writes accept a :class:`~quayside.functions.layout.PartitionLayout`. The target is migrated to that layout
once, and the layout is stored in its table properties. Subsequent writes derive the partition column
automatically, and keyed writes read and rewrite only the affected partitions.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from quayside.functions.layout import PartitionLayout
from quayside.operators import merge
from quayside.plans import staging
from quayside.plans.checks import require_non_empty
from quayside.sources import tables

_SIMPLE_PARTITION_TYPES = (DateType, IntegralType, StringType)

# Table properties: the partition layout, and the merge keys (cleared when another write mode adds rows).
_LAYOUT = "quayside.layout"
_MERGED_BY = "quayside.merged_by"

Validator = Callable[[DataFrame], None]
"""Validates the staged rows and raises to prevent them from being published."""

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
"""Computes a table's new contents from its existing and incoming rows."""


def no_gate(stage: DataFrame) -> None:
    """Accept any staged rows (no-op validator)."""


def get_or_create_target(
    rows: DataFrame, target: str, partition_by: str | None = None
) -> DataFrame:
    """Recover ``target``, create it with the schema of ``rows`` if it is missing, and read it."""
    spark = rows.sparkSession
    staging.recover_table(spark, target)
    tables.create_table(spark, target, rows.schema, partition_by)
    return tables.scan_table(spark, target)


def get_write_schema(rows: DataFrame, target: str) -> StructType:
    """Open the target and return its schema, excluding any partition column derived by its layout."""
    table = _Target.open(rows, target)
    derived_columns = (
        [table.layout.column]
        if table.layout and table.layout.column != table.layout.key
        else []
    )
    return table.rows.drop(*derived_columns).schema


def read_affected_partitions(
    rows: DataFrame, target: str, keys: Sequence[str]
) -> DataFrame:
    """Open the target and read the partitions that could contain the keys in ``rows``."""
    table = _Target.open(rows, target)
    return table.touched_by(table.laid_out(rows), keys)


def replace_table(
    rows: DataFrame, target: str, gate: Validator = require_non_empty
) -> None:
    """Replace the target's data and schema. Empty input is rejected by default."""
    spark = rows.sparkSession
    staging.recover_table(spark, target)
    with staging.staged(rows, target) as stage:
        gate(spark.table(stage))
        staging.swap_table(spark, stage, target)


def overwrite_table(rows: DataFrame, table_name: str) -> DataFrame:
    """Overwrite a report, model or landing table and return its stored rows."""
    replace_table(rows, table_name, no_gate)
    return rows.sparkSession.table(table_name)


def seed_table(rows: DataFrame, target: str) -> None:
    """Create the target from ``rows`` if it does not exist. An existing table is left unchanged."""
    staging.recover_table(rows.sparkSession, target)
    if not rows.sparkSession.catalog.tableExists(target):
        overwrite_table(rows, target)


def get_rejects_table_name(target: str) -> str:
    """Return the name of the table that stores a load's rejected inputs."""
    return f"{target}_rejects"


def full_refresh(rows: DataFrame, target: str) -> None:
    """Overwrite all rows by column position, keeping the schema and layout. Empty input truncates the target."""
    table = _Target.open(rows, target)
    table.rewrite(table.laid_out(rows))


def replace_partitions(
    rows: DataFrame, target: str, partition_by: str, clear: Collection[object] = ()
) -> None:
    """Overwrite the partitions present in ``rows``, matching columns by name. Other files are untouched.

    Partitions listed in ``clear`` are overwritten even if ``rows`` has no data for them.
    """
    table = _Target.open(rows, target, partition_by=partition_by)
    if table.described.partition_columns != [partition_by]:
        raise ValueError(f"{target} is not partitioned by {partition_by}")
    table.allow_repeats()
    table.rewrite_partitions(table.laid_out(rows).select(*table.rows.columns), clear)


def replace_partitions_by_move(
    rows: DataFrame, target: str, partition_by: str, values: Collection[object]
) -> None:
    """Replace the listed partitions by moving staged files into the target.

    Columns are matched by name, and all ``rows`` must belong to the listed partitions. Unlike
    :func:`replace_partitions`, this writes the rows once and avoids a shuffle, at the cost of one file per task
    and partition. External tables retain the files of dropped partitions, so they fall back to an overwrite.
    """
    spark = rows.sparkSession
    table = _Target.open(rows, target, partition_by=partition_by)
    if table.described.is_external or table.described.partition_columns != [
        partition_by
    ]:
        replace_partitions(rows, target, partition_by, clear=values)
        return
    create_stage = partial(tables.create_table_like, spark, model=target)
    insert = partial(tables.insert_rows, rebalance=False)
    with staging.staged(
        table.laid_out(rows).select(*table.rows.columns), target, create_stage, insert
    ) as stage:
        table.allow_repeats()
        staging.swap_partition_files(spark, stage, target, values)


def append_with_defaults(
    rows: DataFrame,
    target: str,
    defaults: Mapping[str, Column],
    layout: PartitionLayout | None = None,
) -> None:
    """Append by column name, filling missing columns from ``defaults``, then from the table's column defaults.

    The rows are staged first, so a failed append adds none, regardless of the output committer. ``layout``
    applies when the target is created.
    """
    rows = rows.withColumns(
        {name: value for name, value in defaults.items() if name not in rows.columns}
    )
    if layout:
        _Target.open(rows, target, layout)
    _Target.open(rows, target).append(rows)


def upsert(
    rows: DataFrame,
    target: str,
    keys: Sequence[str],
    null_safe: bool = False,
    gate: Validator = no_gate,
    layout: PartitionLayout | None = None,
) -> None:
    """Stage ``rows`` by column position, validate them with ``gate``, and upsert them on ``keys``.

    The staging table is written before validation, so the validated rows are exactly the ones published.
    """
    table = _Target.open(rows, target, layout)
    rows = table.laid_out(rows)
    if not table.rows.inputFiles():
        table.rewrite(rows, gate)
        return
    create_stage = partial(
        tables.create_table, rows.sparkSession, schema=table.rows.schema
    )
    with staging.staged(
        tables.move_partition_columns_last(rows, target), target, create_stage
    ) as stage:
        incoming_df = rows.sparkSession.table(stage)
        gate(incoming_df)
        upserted_df = merge.upsert_by_key(
            table.touched_by(incoming_df, keys), incoming_df, keys, null_safe
        )
        if table.key_partition(keys):
            table.allow_repeats()
            table.rewrite_partitions(upserted_df)
        else:
            table.rewrite(upserted_df)


def replace_by_key(rows: DataFrame, target: str, keys_df: DataFrame) -> None:
    """Delete the target rows whose key is in ``keys_df``, then insert ``rows`` by column name.

    Unlike an upsert, this also deletes keys that have no new rows. If there is nothing to delete, such as
    when all files in a load are new, the rows are appended without rewriting existing files.
    """
    table = _Target.open(rows, target)
    if (
        not table.rows.inputFiles()
        or merge.semi_join(table.rows, keys_df, keys_df.columns).isEmpty()
    ):
        table.append(
            rows.select(*(name for name in table.rows.columns if name in rows.columns))
        )
    else:
        retained_df = merge.anti_join(table.rows, keys_df, keys_df.columns)
        table.rewrite(retained_df.unionByName(table.laid_out(rows)))


def merge_newest(
    rows: DataFrame,
    target: str,
    keys: Sequence[str],
    order_by: str,
    tiebreakers: Sequence[str] | None = None,
    layout: PartitionLayout | None = None,
) -> None:
    """Merge ``rows`` into the target using :func:`quayside.operators.merge.merge_latest`."""
    merge_into(
        rows,
        target,
        keys,
        lambda old, new: merge.merge_latest(old, new, keys, order_by, tiebreakers),
        layout,
    )


def merge_into(
    rows: DataFrame,
    target: str,
    keys: Sequence[str],
    combine: CombineFn,
    layout: PartitionLayout | None = None,
) -> None:
    """Write ``combine(existing rows, rows)`` to the target. ``combine`` must reduce each key independently.

    The result does not depend on the layout. The first merge scans the full target to deduplicate existing
    rows, as does the first merge after another write mode has added rows. If the target is partitioned by a
    merge key, subsequent merges read and rewrite only the partitions affected by ``rows``.
    """
    table = _Target.open(rows, target, layout)
    merged_by = json.dumps(sorted(keys))
    rows = table.laid_out(rows)

    def merge_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return table.laid_out(combine(existing_df, new_df)).select(*table.rows.columns)

    if (
        not table.key_partition(keys)
        or table.described.properties.get(_MERGED_BY) != merged_by
    ):
        table.rewrite(merge_rows(table.rows, rows), merged_by=merged_by)
        return
    # Stage the rows because they are read twice, and both reads must yield the same partitions.
    with staging.staged(rows, target) as stage:
        incoming_df = rows.sparkSession.table(stage)
        table.rewrite_partitions(
            merge_rows(table.touched_by(incoming_df, keys), incoming_df)
        )


class _Target(NamedTuple):
    """A handle to a target table. ``rows`` reflects ``layout``, which may be pending until the next rewrite."""

    name: str
    rows: DataFrame
    described: tables.TableMetadata
    layout: PartitionLayout | None

    @classmethod
    def open(
        cls,
        rows: DataFrame,
        name: str,
        layout: PartitionLayout | None = None,
        partition_by: str | None = None,
    ) -> "_Target":
        spark = rows.sparkSession
        existing_df = get_or_create_target(
            layout.applied(rows) if layout else rows,
            name,
            layout.column if layout else partition_by,
        )
        metadata = tables.describe_table(spark, name)
        if (
            layout
            and metadata.partition_columns == [layout.column]
            and _LAYOUT not in metadata.properties
        ):
            if not existing_df.inputFiles():
                metadata.properties[_LAYOUT] = json.dumps(layout)
                tables.set_table_properties(spark, name, {_LAYOUT: json.dumps(layout)})
        if not layout and _LAYOUT in metadata.properties:
            layout = PartitionLayout(*json.loads(metadata.properties[_LAYOUT]))
        table = cls(name, existing_df, metadata, layout)
        return (
            table._replace(rows=layout.applied(existing_df))
            if table.awaits_layout()
            else table
        )

    def awaits_layout(self) -> bool:
        return self.layout is not None and self.described.properties.get(
            _LAYOUT
        ) != json.dumps(self.layout)

    def laid_out(self, rows: DataFrame) -> DataFrame:
        return self.layout.applied(rows) if self.layout else rows

    def key_partition(self, keys: Sequence[str]) -> str | None:
        """Return the partition column if each key maps to a single partition that can be filtered by value."""
        match self.described.partition_columns:
            case [column] if not self.awaits_layout() and isinstance(
                self.rows.schema[column].dataType, _SIMPLE_PARTITION_TYPES
            ):
                return (
                    column
                    if (self.layout.key if self.layout else column) in keys
                    else None
                )
        return None

    def touched_by(self, incoming_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if column := self.key_partition(keys):
            return staging.filter_partitions(
                self.rows, column, staging.get_partition_values(incoming_df, column)
            )
        return self.rows

    def allow_repeats(self) -> None:
        if self.described.properties.get(_MERGED_BY):
            tables.set_table_properties(
                self.rows.sparkSession, self.name, {_MERGED_BY: ""}
            )

    def append(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        rows = self.laid_out(rows)
        if unknown_columns := rows.drop(*self.rows.columns).columns:
            raise ValueError(f"{self.name} has no columns {unknown_columns}")
        missing_fields = self.rows.drop(*rows.columns).schema
        defaults = {
            field.name: F.expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
            for field in missing_fields
        }
        create_stage = partial(tables.create_table_like, spark, model=self.name)
        with staging.staged(
            rows.withColumns(defaults).select(*self.rows.columns),
            self.name,
            create_stage,
        ) as stage:
            self.allow_repeats()
            staging.add_files(spark, stage, self.name)

    def rewrite(
        self, rows: DataFrame, gate: Validator = no_gate, merged_by: str = ""
    ) -> None:
        spark = rows.sparkSession
        properties = {
            _LAYOUT: self.layout and json.dumps(self.layout),
            _MERGED_BY: merged_by,
        }

        def create_stage(stage: str) -> None:
            if self.awaits_layout():
                tables.create_table(spark, stage, self.rows.schema, self.layout.column)
            else:
                tables.create_table_like(spark, stage, self.name)
            tables.set_table_properties(
                spark,
                stage,
                {name: value for name, value in properties.items() if value},
            )

        with staging.staged(rows, self.name, create_stage) as stage:
            gate(spark.table(stage))
            staging.swap_table(spark, stage, self.name)

    def rewrite_partitions(
        self, rows: DataFrame, clear: Collection[object] = ()
    ) -> None:
        with staging.staged_like_target(rows, self.name) as stage:
            staging.swap_partitions(rows.sparkSession, stage, self.name, clear)

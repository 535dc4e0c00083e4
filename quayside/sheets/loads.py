"""Load tabs into typed tables, processing all loads for a table in one pass."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from quayside.functions.cells import (
    first_invalid_column,
    is_percentage,
    parse_cell,
    percent_to_fraction,
    strip_currency,
)
from quayside.operators.columns import with_column_no_pushdown
from quayside.operators.merge import anti_join
from quayside.plans.writes import (
    get_rejects_table_name,
    replace_by_key,
    overwrite_table,
)
from quayside.session import cached
from quayside.sheets.grids import explode_data_rows, join_loads_to_tabs
from quayside.sources.csv_files import load_staged_csv, stage_csv
from quayside.sources.tables import as_schema


@dataclass(frozen=True)
class SheetTableSpec:
    """Target schema and cleaning rules for a tab. Cells are cleaned, then mapped to columns by position.

    Empty cells become null, except in string columns. In the columns listed in ``percentages``, values such as
    ``12.5%`` are parsed as fractions.
    """

    schema: str
    trim: bool = False
    strip_currency: bool = False
    percentages: tuple[str, ...] = ()

    def clean(self, cell: Column) -> Column:
        cell = strip_currency(cell) if self.strip_currency else cell
        return F.trim(cell) if self.trim else cell

    def value(self, cell: Column, field: StructField) -> Column:
        parsed = parse_cell(cell, field.dataType)
        if field.name in self.percentages:
            return F.when(is_percentage(cell), percent_to_fraction(cell)).otherwise(
                parsed
            )
        return parsed


INTEGER_TABLE_SPEC = SheetTableSpec("col1 INT, col2 INT, col3 INT, col4 INT", trim=True)
CHANNEL_SPEND_SPEC = SheetTableSpec(
    "spend_date DATE, channel STRING, campaign STRING, cost DOUBLE, rate DOUBLE",
    strip_currency=True,
    percentages=("rate",),
)


def load_sheets(
    loads_df: DataFrame,
    tabs_df: DataFrame,
    spec: SheetTableSpec,
    target: str,
    export: str | None = None,
    audit_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replace each load's rows in the target, write failed loads to the rejects table, and return the failures.

    A failed load is rejected in full, keeps its existing rows and does not block other loads. Its ``reason`` is
    ``no_tab``, ``no_header``, ``wrong_width``, or ``invalid_cell`` with the first invalid ``row_no`` and
    ``column_name``. An upstream ``failure`` takes precedence as the reason. If ``export`` is set, the cells are
    staged as CSV under that name and loaded from there. ``audit_columns``, such as a run ID, are added to each row.
    """
    columns = as_schema(spec.schema).names
    failure_columns = ["failure"] if "failure" in loads_df.columns else []
    reason = F.coalesce(
        *failure_columns,
        "reason",
        F.when(F.col("width") != len(columns), "wrong_width"),
    )
    joined_df = join_loads_to_tabs(loads_df, tabs_df).withColumn("reason", reason)
    raw_df = explode_data_rows(joined_df.filter(F.col("reason").isNull())).select(
        "load_id",
        "row_no",
        *[F.get("cells", index).alias(name) for index, name in enumerate(columns)],
    )
    if export:
        stage_csv(raw_df, export, header=True, replace=True)
        raw_df = load_staged_csv(
            tabs_df.sparkSession, export, raw_df.schema, header=True
        )

    with cached(_cast_columns(raw_df, spec)) as typed_df:
        rejected_df = joined_df.filter(F.col("reason").isNotNull()).select(
            "load_id", "reason"
        )
        failed_df = overwrite_table(
            rejected_df.unionByName(
                _find_invalid_loads(typed_df), allowMissingColumns=True
            ),
            get_rejects_table_name(target),
        )
        valid_df = (
            anti_join(typed_df, failed_df, ["load_id"])
            .drop("_invalid")
            .withColumns(dict(audit_columns or {}))
        )
        replace_by_key(
            valid_df,
            target,
            anti_join(loads_df.select("load_id"), failed_df, ["load_id"]),
        )
    return failed_df


def filter_integer_loads(loads_df: DataFrame) -> DataFrame:
    """Return the loads targeting ``sheet_ints``, with ``header_line`` always set to 1."""
    return loads_df.filter(F.col("target_table") == "sheet_ints").withColumn(
        "header_line", F.lit(1)
    )


def load_integer_sheets(
    loads_df: DataFrame, tabs_df: DataFrame, target: str
) -> DataFrame:
    """Run the loads targeting ``sheet_ints``, staging them as CSV in ``<target>_export``."""
    return load_sheets(
        filter_integer_loads(loads_df),
        tabs_df,
        INTEGER_TABLE_SPEC,
        target,
        export=f"{target}_export",
    )


def load_spend_sheets(
    loads_df: DataFrame, tabs_df: DataFrame, target: str
) -> DataFrame:
    """Run the loads targeting ``channel_spend``."""
    return load_sheets(
        loads_df.filter(F.col("target_table") == "channel_spend"),
        tabs_df,
        CHANNEL_SPEND_SPEC,
        target,
    )


def _cast_columns(raw_df: DataFrame, spec: SheetTableSpec) -> DataFrame:
    """Clean and cast the string columns, recording each row's first invalid column in ``_invalid``."""
    schema = as_schema(spec.schema)
    cells = F.col("_cells")
    return (
        with_column_no_pushdown(
            raw_df,
            "_cells",
            F.array(*[spec.clean(F.col(name)) for name in schema.names]),
        )
        .withColumns(
            {
                field.name: spec.value(cells[index], field)
                for index, field in enumerate(schema)
            }
        )
        .withColumn("_invalid", first_invalid_column(cells, schema))
        .drop("_cells")
    )


def _find_invalid_loads(typed_df: DataFrame) -> DataFrame:
    return (
        typed_df.filter(F.col("_invalid").isNotNull())
        .groupBy("load_id")
        .agg(
            F.lit("invalid_cell").alias("reason"),
            F.min("row_no").alias("row_no"),
            F.min_by("_invalid", "row_no").alias("column_name"),
        )
    )

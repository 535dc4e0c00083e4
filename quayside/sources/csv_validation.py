"""Validate and load CSV from external systems, rejecting the entire file if any record is malformed.

Spark's CSV reader tolerates malformed quoting and cannot report which record of a file is invalid. This module
numbers every record and validates every field against its type before loading anything.
"""

from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayside.functions.cells import parse_cell
from quayside.operators.columns import with_column_no_pushdown
from quayside.operators.merge import anti_join
from quayside.plans.staging import recover_table
from quayside.plans.writes import (
    append_with_defaults,
    get_write_schema,
    get_rejects_table_name,
    replace_by_key,
    overwrite_table,
)
from quayside.session import checkpoint, releasing_checkpoints
from quayside.sources.csv_records import (
    read_records,
    split_fields,
    split_records,
    unquote_field,
)
from quayside.sources.files import extract_file_name, list_files
from quayside.sources.tables import as_schema, get_declared_schema


class CsvDialect(NamedTuple):
    """CSV parsing options. ``time_format`` is a Spark datetime pattern and defaults to second precision.

    Empty fields are parsed as null. So are quoted empty strings, unless ``keeps_empty_text`` is set.
    """

    time_format: str | None = None
    keeps_empty_text: bool = False
    skips_byte_order_mark: bool = False


# The dialect of this library's exports and of most database exports.
EXPORT_DIALECT = CsvDialect(
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]", keeps_empty_text=True, skips_byte_order_mark=True
)


def parse_csv_records(
    files_df: DataFrame, schema: StructType | str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Parse each file's ``body`` into rows with ``record_no`` and ``reason``, applying ``schema`` by position.

    Empty lines are skipped, and so is the first record where ``has_header`` is true, unless its quoting is
    malformed. ``reason`` is null for a valid record; otherwise it is ``quoting``, ``field_count`` or the name of
    the leftmost invalid field. Other columns of ``files_df`` are passed through.
    """
    body = (
        F.regexp_replace("body", "\\A\ufeff", "")
        if dialect.skips_byte_order_mark
        else F.col("body")
    )
    records_df = files_df.select(
        "*", F.posexplode(split_records(body)).alias("record_no", "record")
    ).drop("body")
    return _parse_and_validate(
        records_df.withColumn("record_no", F.col("record_no") + 1),
        as_schema(schema),
        dialect,
    )


def find_first_errors(
    files_df: DataFrame, schema: StructType | str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return one row per invalid file, with the ``record_no`` and ``reason`` of its first invalid record."""
    return _aggregate_first_errors(
        parse_csv_records(files_df, schema, dialect),
        files_df.drop("body", "has_header").columns,
    )


@releasing_checkpoints()
def bulk_load(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    target: str,
    header: Column | bool = False,
    file_id: Column | str = "name",
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Load files of any size from ``path`` into ``target``, keyed by ``file_id``. Store and return the rejects.

    ``header`` and ``file_id`` may be expressions over a file's ``name``. Each file replaces its previously loaded rows,
    so reloading is idempotent and an empty file deletes them. Existing rows of a rejected file are left unchanged.
    """
    name_columns = {"name": extract_file_name(F.col("file"))}
    file_id_col = (F.col(file_id) if isinstance(file_id, str) else file_id).alias(
        "file_id"
    )
    records_df = read_records(spark, path, dialect.skips_byte_order_mark).withColumns(
        name_columns
    )
    records_df = records_df.select(
        file_id_col, F.lit(header).alias("has_header"), "record_no", "record"
    )
    records_df = checkpoint(_parse_and_validate(records_df, as_schema(schema), dialect))
    rejects_df = overwrite_table(
        _aggregate_first_errors(records_df, ["file_id"]), get_rejects_table_name(target)
    )
    valid_files_df = anti_join(
        list_files(spark, path).withColumns(name_columns).select(file_id_col),
        rejects_df,
        ["file_id"],
    )
    replace_by_key(
        anti_join(records_df, rejects_df, ["file_id"]).drop("record_no", "reason"),
        target,
        valid_files_df,
    )
    return rejects_df


@releasing_checkpoints()
def load_into(
    spark: SparkSession,
    path: str,
    target: str,
    header: bool = False,
    dialect: CsvDialect = EXPORT_DIALECT,
) -> DataFrame:
    """Append one CSV export (a file or directory of any size) to an existing table, using the table's schema.

    If any record is invalid, nothing is loaded. The first error in each file is stored and returned.
    """
    recover_table(spark, target)
    declared_schema = get_declared_schema(spark, target)
    schema = StructType(
        [
            declared_schema[name]
            for name in get_write_schema(spark.table(target), target).names
        ]
    )
    records_df = read_records(spark, path, dialect.skips_byte_order_mark).withColumn(
        "has_header", F.lit(header)
    )
    records_df = checkpoint(
        _parse_and_validate(
            records_df.withColumnRenamed("file", "_file"),
            schema,
            dialect,
            "_record_no",
            "_reason",
        )
    )
    validation_df = records_df.select("_file", "_record_no", "_reason").toDF(
        "file", "record_no", "reason"
    )
    rejects_df = overwrite_table(
        _aggregate_first_errors(validation_df, ["file"]), get_rejects_table_name(target)
    )
    if rejects_df.isEmpty():
        append_with_defaults(records_df.select(*schema.names), target, {})
    return rejects_df


def _parse_and_validate(
    records_df: DataFrame,
    schema: StructType,
    dialect: CsvDialect,
    record_no_col: str = "record_no",
    reason_col: str = "reason",
) -> DataFrame:
    """Replace ``record`` and ``has_header`` with the typed columns of ``schema`` and an error reason.

    ``record_no_col`` and ``reason_col`` name the output columns for the record number and the reason.
    """
    passthrough_columns = records_df.drop("record", "record_no", "has_header").columns
    fields = F.col("_fields")
    # Use one column per field, because Spark has no codegen for higher-order array functions.
    text_columns = {
        f"_text_{position}": unquote_field(F.get(fields, position))
        for position in range(len(schema))
    }
    text_field_pairs = [
        (F.col(name), field) for name, field in zip(text_columns, schema)
    ]

    def parse_field(text: Column, field: StructField) -> Column:
        text = text if dialect.keeps_empty_text else F.nullif(text, F.lit(""))
        return parse_cell(text, field.dataType, dialect.time_format).alias(field.name)

    field_errors = (
        F.when((text != "") & F.col(field.name).isNull(), field.name)
        for text, field in text_field_pairs
    )
    error_reason = (
        F.when(fields.isNull(), "quoting")
        .when(F.size(fields) != len(schema), "field_count")
        .otherwise(F.coalesce(*field_errors))
    )
    return (
        with_column_no_pushdown(records_df, "_fields", split_fields(F.col("record")))
        .filter(~(F.col("has_header") & (F.col("record_no") == 1)) | fields.isNull())
        .withColumns(text_columns)
        .select(
            *passthrough_columns,
            *starmap(parse_field, text_field_pairs),
            F.col("record_no").alias(record_no_col),
            fields,
            *text_columns,
        )
        .withColumn(reason_col, error_reason)
        .drop("_fields", *text_columns)
    )


def _aggregate_first_errors(
    records_df: DataFrame, file_columns: list[str]
) -> DataFrame:
    return (
        records_df.filter(F.col("reason").isNotNull())
        .groupBy(*file_columns)
        .agg(
            F.min("record_no").alias("record_no"),
            F.min_by("reason", "record_no").alias("reason"),
        )
    )

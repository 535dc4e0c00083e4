"""Helpers for Spark catalog tables, identified as ``table`` or ``database.table``."""

import json
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VarcharType

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


class TableMetadata(NamedTuple):
    """Catalog metadata for a table, excluding its schema."""

    folder: str | None
    is_external: bool
    partition_columns: list[str]
    properties: dict[str, str]


def validate_table_name(table: str) -> str:
    """Return ``table`` if it is safe to interpolate into SQL; otherwise raise ``ValueError``."""
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"Not a plain table name: {table!r}")
    return table


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, so that writes from streams or other sessions are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType | str,
    partition_by: str | None = None,
) -> None:
    """Create an empty Parquet table with nullable columns if it does not already exist."""
    columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {validate_table_name(table)} ({columns_ddl}) USING parquet {partition_clause}"
    )


def create_table_like(spark: SparkSession, table: str, model: str) -> None:
    """Create an empty table with the schema, format and partitioning of ``model``."""
    spark.sql(
        f"CREATE TABLE {validate_table_name(table)} LIKE {validate_table_name(model)}"
    )


def rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(
        f"ALTER TABLE {validate_table_name(table)} RENAME TO {validate_table_name(new_name)}"
    )
    # On rename, Spark's in-memory catalog loses track of partitions whose paths need escaping.
    if partition_columns(spark, new_name):
        spark.sql(f"MSCK REPAIR TABLE {new_name} SYNC PARTITIONS")


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {validate_table_name(table)}")


def list_tables_with_prefix(spark: SparkSession, prefix: str) -> list[str]:
    """List the table names that start with ``prefix``, using the prefix's casing and database qualifier."""
    database, _, name_prefix = validate_table_name(prefix).rpartition(".")
    table_rows = spark.sql(
        f"SHOW TABLES {'IN ' + database if database else ''} LIKE '{name_prefix}*'"
    ).collect()
    names = [row.tableName for row in table_rows if not row.isTemporary]
    return [
        prefix + name[len(name_prefix) :]
        for name in names
        if name.lower().startswith(name_prefix.lower())
    ]


def describe_table(spark: SparkSession, table: str) -> TableMetadata:
    [[metadata_json]] = spark.sql(
        f"DESCRIBE TABLE EXTENDED {validate_table_name(table)} AS JSON"
    ).collect()
    metadata = json.loads(metadata_json)
    partition_keys = metadata.get("partition_columns", [])
    properties = metadata.get("table_properties", {})
    return TableMetadata(
        metadata.get("location"),
        metadata.get("type") == "EXTERNAL",
        partition_keys,
        properties,
    )


def get_declared_schema(spark: SparkSession, table: str) -> StructType:
    """Return the table's schema with its CHAR/VARCHAR length limits, which a DataFrame schema omits."""
    column_types = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE {validate_table_name(table)}").collect()
    }

    def get_declared_type(field: StructField) -> DataType:
        length_match = re.fullmatch(r"(?:var)?char\((\d+)\)", column_types[field.name])
        return VarcharType(int(length_match[1])) if length_match else field.dataType

    return StructType(
        [
            StructField(field.name, get_declared_type(field))
            for field in spark.table(table).schema
        ]
    )


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the URI of the table's data directory."""
    return describe_table(spark, table).folder


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return describe_table(spark, table).partition_columns


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    for name, value in properties.items():
        spark.sql(
            f"ALTER TABLE {validate_table_name(table)} SET TBLPROPERTIES ({{name}} = {{value}})",
            name=name,
            value=value,
        )


def move_partition_columns_last(rows: DataFrame, table: str) -> DataFrame:
    """Move the partition columns of ``table`` to the end, matching their position in the table's schema."""
    return _last(rows, partition_columns(rows.sparkSession, table))


def insert_rows(
    rows: DataFrame, table: str, overwrite: bool = False, rebalance: bool = True
) -> None:
    """Insert ``rows`` into ``table``, matching columns by position.

    Rows for a partitioned table are rebalanced first, so that a small partition gets one file and a
    large one is written by many tasks. Without ``rebalance``, each task writes a file to each of its partitions.
    """
    spark = rows.sparkSession
    if partition_keys := partition_columns(spark, table):
        rows = _last(rows, partition_keys).toDF(*spark.table(table).columns)
        rows = rows.hint("rebalance", *partition_keys) if rebalance else rows
    rows.write.insertInto(table, overwrite)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as log entries, from literals in the plan to avoid starting a Python worker."""
    struct_type = as_schema(schema)
    row_structs = [
        F.struct(
            *[
                F.lit(value).cast(field.dataType)
                for value, field in zip(row, struct_type, strict=True)
            ]
        )
        for row in rows
    ]
    rows_array = F.array(*row_structs).cast(f"array<{struct_type.simpleString()}>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def _last(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    trailing_columns = [name for name in names if name in rows.columns]
    return (
        rows.select(*rows.drop(*trailing_columns).columns, *trailing_columns)
        if trailing_columns
        else rows
    )

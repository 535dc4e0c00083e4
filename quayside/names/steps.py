"""Intermediate results of the name list load, for debugging how a file was parsed."""

from pyspark.sql import DataFrame, SparkSession

from quayside.names.lists import FIELDS, is_downloaded, loadable
from quayside.names.queries import read_files
from quayside.operators.lines import (
    data_lines,
    drop_blank_lines,
    skip_first_line,
    split_fields,
    split_lines,
)


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each downloaded file into numbered lines."""
    return split_lines(
        read_files(spark, data_dir).filter(is_downloaded()).select("file_id", "body")
    )


def lines_below_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's lines, excluding the header."""
    return skip_first_line(file_lines(spark, data_dir))


def filled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines to parse, excluding headers and empty lines."""
    return drop_blank_lines(lines_below_header(spark, data_dir))


def loadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse name and gender from every loadable file, including superseded downloads."""
    return split_fields(
        data_lines(loadable(read_files(spark, data_dir)).select("file_id", "body")),
        FIELDS,
    )

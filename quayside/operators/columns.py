"""Projection and filter helpers that control predicate pushdown."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluated once per row regardless of how many filters reference it.

    Spark inlines a plain projection into every filter it pushes down, which could parse the same document
    several times. Filters on a generated column are not pushed below its generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(reduce(and_, map(F.isnotnull, columns or df.columns)))

"""DataFrame transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def wrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unwrap_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in input_cols), *result_cols
    )


def add_row_number(rows: DataFrame, *order_by: str) -> DataFrame:
    """Add a global zero-based row ``number`` in ``order_by`` order. ``rows`` is read twice.

    Each task numbers one range partition, and rows with equal sort keys are also spread across partitions. The
    broadcast table of offsets has one row per partition.
    """
    partitioned_df = rows.withColumn(
        "number", F.monotonically_increasing_id()
    ).repartitionByRange(*order_by, "number")
    indexed_df = checkpoint(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    indexed_df = indexed_df.withColumn("part", F.shiftright("number", _ROW_BITS))
    offset = (
        F.sum("count").over(Window.orderBy("part"))
        - F.col("count")
        - F.shiftleft("part", _ROW_BITS)
    )
    offsets_df = (
        indexed_df.groupBy("part").count().select("part", offset.alias("shift"))
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "part").withColumn(
        "number", F.col("number") + F.col("shift")
    )
    return numbered_df.drop("part", "shift")

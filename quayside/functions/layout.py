"""Partition layouts that map each key to one partition, so that a load rewrites only the affected partitions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PartitionLayout(NamedTuple):
    """A partition ``column`` and the SQL ``expression`` that derives it from the ``key`` column."""

    column: str
    key: str
    expression: str

    def applied(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.column, F.expr(self.expression))


def by_value(key: str) -> PartitionLayout:
    """Partition by the value of a low-cardinality key, such as a date."""
    return PartitionLayout(key, key, f"`{key}`")


def by_id_block(
    key: str, ids_per_block: int = 10_000_000, max_blocks: int = 4096
) -> PartitionLayout:
    """Partition by id range to co-locate new and recently updated rows. Block numbers wrap at ``max_blocks``."""
    return PartitionLayout(
        f"{key}_block",
        key,
        f"CAST(pmod(`{key}` DIV {ids_per_block:d}, {max_blocks:d}) AS INT)",
    )


def by_hash(key: str, num_blocks: int = 16) -> PartitionLayout:
    """Hash-partition a key with no natural order into evenly sized blocks. Use about one block per gigabyte."""
    return PartitionLayout(
        f"{key}_block", key, f"CAST(pmod(xxhash64(`{key}`), {num_blocks:d}) AS INT)"
    )

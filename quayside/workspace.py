"""Scratch workspaces that isolate a run's tables and files from published data."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.session import get_checkpoint_dir
from quayside.sources.tables import create_table, insert_rows

_created_workspaces: list[str] = []


@dataclass(frozen=True)
class Workspace:
    """A dedicated database and directory under the cluster's shared checkpoint directory."""

    database: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession) -> "Workspace":
        database = f"quayside_{uuid4().hex[:12]}"
        folder = f"{get_checkpoint_dir(spark)}/{database}"
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {{location}}",
            location=f"{folder}/tables",
        )
        _created_workspaces.append(database)
        return cls(database, folder)

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace."""
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        """Return the path of a file or directory in this workspace."""
        return f"{self.folder}/{name}"

    def copy_of(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` to a new table and return its qualified name."""
        table = self.table(name)
        create_table(df.sparkSession, table, df.schema, partition_by)
        insert_rows(df, table)
        return table


@contextmanager
def discarding_workspaces(spark: SparkSession) -> Iterator[None]:
    """On exit, drop the databases of all workspaces that this process created inside the ``with`` block."""
    initial_count = len(_created_workspaces)
    try:
        yield
    finally:
        while len(_created_workspaces) > initial_count:
            spark.sql(f"DROP DATABASE {_created_workspaces.pop()} CASCADE")

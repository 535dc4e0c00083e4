"""Row-count checks that must pass before a result is published."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class CheckFailedError(Exception):
    """Raised when a failed data quality check blocks publishing."""


@dataclass(frozen=True)
class Check:
    """A check that the first column of a query's first row is at least ``minimum``.

    The query can reference catalog tables directly, and the job's input DataFrames as ``{name}``. Output checks
    can reference the staged rows as ``{stage}``. In a query with placeholders, escape literal braces by doubling them.
    """

    query: str
    minimum: int

    def observe(
        self, spark: SparkSession, inputs: Mapping[str, DataFrame]
    ) -> int | None:
        row = spark.sql(self.query, **inputs).first()
        return row[0] if row else None

    def accepts(self, observed: int | None) -> bool:
        return observed is not None and observed >= self.minimum


def min_rows_check(name: str, min_rows: int) -> Check:
    """Build a check that the DataFrame called ``name`` has at least ``min_rows`` rows."""
    return Check(f"SELECT count(*) FROM {{{name}}}", min_rows)


def check_inputs(
    spark: SparkSession, checks: Sequence[Check], inputs: Mapping[str, DataFrame]
) -> None:
    """Run the checks in order and raise :class:`CheckFailedError` on the first failure."""
    _run_checks(spark, "Input", checks, inputs)


def check_outputs(
    stage: DataFrame, checks: Sequence[Check], inputs: Mapping[str, DataFrame]
) -> None:
    """Run the checks as in :func:`check_inputs`, with the staged rows available as ``{stage}``."""
    _run_checks(stage.sparkSession, "Output", checks, {**inputs, "stage": stage})


def require_non_empty(stage: DataFrame) -> None:
    if stage.isEmpty():
        raise CheckFailedError("Output check failed: the result has no rows")


def _run_checks(
    spark: SparkSession,
    phase: str,
    checks: Sequence[Check],
    inputs: Mapping[str, DataFrame],
) -> None:
    for check in checks:
        observed = check.observe(spark, inputs)
        if not check.accepts(observed):
            raise CheckFailedError(
                f"{phase} check failed: {check.query!r} gave {observed}, under {check.minimum}"
            )

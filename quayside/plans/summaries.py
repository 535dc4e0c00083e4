"""Keyed summary tables, each defined by a query with input and output checks."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.checks import Check, CheckFailedError, check_inputs, check_outputs
from quayside.plans.staging import recover_table
from quayside.plans.writes import replace_table, upsert
from quayside.sources.tables import as_schema, create_table, create_literal_df

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "check_no INT, phase STRING, observed BIGINT, minimum BIGINT, status STRING"
)


@dataclass(frozen=True)
class SummarySpec:
    """A summary table's definition: its query, target and data quality checks.

    Query columns map to target columns by position. If the target does not exist, it is created with
    ``schema``, which defaults to the query's schema.
    """

    target: str
    keys: Sequence[str]
    query: str
    input_checks: Sequence[Check] = ()
    output_checks: Sequence[Check] = ()
    schema: str | None = None

    @classmethod
    def from_dict(cls, spec: Mapping[str, Any]) -> "SummarySpec":
        """Build a spec from parsed JSON or TOML, where each check has a ``query`` and a ``minimum``."""
        checks = {
            phase: [Check(**check) for check in spec.get(phase, ())]
            for phase in ("input_checks", "output_checks")
        }
        return cls(**{**spec, **checks})


def build_summary(spark: SparkSession, spec: SummarySpec, **inputs: DataFrame) -> None:
    """Validate the inputs, stage and validate the query result, and upsert it into the target.

    A failed check raises :class:`CheckFailedError`, leaving the target unchanged and no staging table behind.
    """
    if spec.schema:
        recover_table(spark, spec.target)
        create_table(spark, spec.target, spec.schema)
    check_inputs(spark, spec.input_checks, inputs)
    df = spark.sql(spec.query, **inputs)
    upsert(
        df,
        spec.target,
        spec.keys,
        gate=lambda stage: check_outputs(stage, spec.output_checks, inputs),
    )


def build_summaries(
    spark: SparkSession, specs: Sequence[SummarySpec], **inputs: DataFrame
) -> dict[str, CheckFailedError]:
    """Build each summary in order, continuing past failed checks. Log the failures and return them by target."""
    failures = {}
    for spec in specs:
        try:
            build_summary(spark, spec, **inputs)
        except CheckFailedError as error:
            log.warning("%s was not published. %s", spec.target, error)
            failures[spec.target] = error
    return failures


def rebuild_from_query(
    spark: SparkSession, query: str, target: str, **inputs: DataFrame
) -> None:
    """Replace the target's data and schema with the staged query result, unless the result is empty."""
    replace_table(spark.sql(query, **inputs), target)


def build_check_report(
    spark: SparkSession, spec: SummarySpec, **inputs: DataFrame
) -> DataFrame:
    """Dry-run a spec's checks, reporting each as ``passed``, ``failed`` or, after the first failure, ``skipped``."""
    checks = [("input", check) for check in spec.input_checks]
    checks += [("output", check) for check in spec.output_checks]
    report, status = [], "passed"
    for check_no, (phase, check) in enumerate(checks, start=1):
        if status == "passed":
            stage_input = (
                {"stage": _build_dry_run_stage(spark, spec, inputs)}
                if phase == "output"
                else {}
            )
            observed = check.observe(spark, {**inputs, **stage_input})
            status = "passed" if check.accepts(observed) else "failed"
        else:
            observed, status = None, "skipped"
        report.append((check_no, phase, observed, check.minimum, status))
    return create_literal_df(spark, report, REPORT_SCHEMA)


def _build_dry_run_stage(
    spark: SparkSession, spec: SummarySpec, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the query result with the column names it would have in the staging table."""
    df = spark.sql(spec.query, **inputs)
    if spec.schema:
        return df.toDF(*as_schema(spec.schema).names)
    return (
        df.toDF(*spark.table(spec.target).columns)
        if spark.catalog.tableExists(spec.target)
        else df
    )

"""Run the declared checks on a data directory and write the results to the audit layer."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feira.models.lineage import MODELS
from feira.quality.checks import CHECK_RESULT_SCHEMA, Check, CheckResult, run_checks
from feira.quality.rules import CONSTRAINTS, SOURCE_CHECKS, STAGING_CHECKS
from feira.sources.tables import read_table
from feira.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_relations(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> dict[str, DataFrame]:
    """Return the raw tables and models referenced by the checks, keyed by name."""

    def read_relation(name: str) -> DataFrame:
        if name in MODELS:
            return MODELS[name].derive(
                read_table(spark, data_dir, MODELS[name].source_table)
            )
        return read_table(spark, data_dir, name)

    return {
        name: read_relation(name)
        for name in {field.relation for check in checks for field in check.fields_read}
    }


def report_check_results(
    warehouse: Warehouse, name: str, results: Sequence[CheckResult]
) -> DataFrame:
    """Log each failed check as an error and write all results to ``audit.<name>``."""
    for stage, table, column, check, failures, passed in results:
        if not passed:
            log.error(
                "The %s check %s failed on %s.%s (failures: %s).",
                stage,
                check,
                table,
                column,
                failures,
            )
    return warehouse.report(name, results, CHECK_RESULT_SCHEMA)


def source_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the raw tables for nulls, duplicate keys, unexpected values and orphan foreign keys."""
    return _run_and_report_checks(
        warehouse or Warehouse.trial(spark), data_dir, "source_checks", SOURCE_CHECKS
    )


def staging_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check every source's staging model, regardless of the source check results."""
    return _run_and_report_checks(
        warehouse or Warehouse.trial(spark), data_dir, "staging_checks", STAGING_CHECKS
    )


def declared_constraints_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count rows that violate the staging views' primary and foreign key constraints, which views cannot enforce."""
    report = _run_and_report_checks(
        warehouse or Warehouse.trial(spark),
        data_dir,
        "declared_constraints",
        CONSTRAINTS,
    )
    return report.withColumnsRenamed(
        {"check_name": "constraint_type", "failures": "failing_rows"}
    )


def _run_and_report_checks(
    warehouse: Warehouse, data_dir: str, name: str, checks: Sequence[Check]
) -> DataFrame:
    results = run_checks(checks, read_relations(warehouse.spark, data_dir, checks))
    return report_check_results(warehouse, name, results).drop("stage")

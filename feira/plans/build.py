"""Quality-gated build: validate raw tables, create and validate staging views, and publish the marts that pass.

A failure blocks only the models downstream of the failing table. Their previous versions stay in
place, so analysts see the last valid data rather than newer invalid data.

Most staging checks apply to columns passed through unchanged from the raw table. These share a scan
with the source checks, and only derived columns require a second scan.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feira.models.descriptions import DESCRIPTIONS
from feira.models.lineage import MARTS, MODELS, STAGING_VIEWS, Model
from feira.quality.checks import (
    Check,
    ColumnRef,
    CheckResult,
    CheckType,
    Stage,
    run_checks,
)
from feira.quality.contracts import ContractError, enforce_contract
from feira.quality.reports import report_check_results
from feira.quality.rules import (
    CONVERSION_CHECKS,
    NON_BLOCKING_CHECK_TYPES,
    SOURCE_CHECKS,
    STAGING_CHECKS,
)
from feira.session import run_concurrently
from feira.sources.schemas import get_file_columns
from feira.sources.tables import find_table_path, read_with_file_schema, read_table
from feira.storage.catalog import find_passthrough_columns
from feira.storage.frames import get_column_types
from feira.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

STATUS_SCHEMA = "model_name string, layer string, materialized string, status string, row_count bigint"


class BuildStatus(StrEnum):
    BUILT = "built"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass
class BuildResult:
    """A build's check results and the published row count for each raw table."""

    findings: list[CheckResult] = field(default_factory=list)
    row_counts: dict[str, int | None] = field(default_factory=dict)

    def failed_checks(self, stage: Stage) -> Counter[str]:
        """Count the failed blocking checks per raw table at the given stage."""
        return Counter(
            result.table_name
            for result in self.findings
            if result.stage == stage
            and not result.passed
            and result.check_name not in NON_BLOCKING_CHECK_TYPES
        )

    def status(self, model: Model) -> BuildStatus:
        if self.failed_checks(Stage.SOURCE)[model.source_table]:
            return BuildStatus.SKIPPED
        if self.failed_checks(Stage.STAGING)[model.source_table]:
            return (
                BuildStatus.FAILED
                if model.layer == Layer.STAGING
                else BuildStatus.SKIPPED
            )
        return BuildStatus.BUILT

    def allows(self, model: Model) -> bool:
        """Return whether the model can be built, given the check results so far."""
        return self.status(model) == BuildStatus.BUILT


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build every staging view, intermediate view and mart, and report the status of each.

    The warehouse prefix determines the target schemas, so a trial build does not affect production tables.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    build = build_models(warehouse, data_dir)
    report_rows = []
    for model in MODELS.values():
        materialized = "view" if model.is_view else "table"
        report_rows.append(
            (
                model.name,
                model.layer,
                materialized,
                build.status(model),
                build.row_counts[model.source_table],
            )
        )
    return warehouse.report("build_status", report_rows, STATUS_SCHEMA)


def build_models(
    warehouse: Warehouse,
    data_dir: str,
    null_counts: Mapping[ColumnRef, int] | None = None,
) -> BuildResult:
    """Build all models from the raw tables in ``data_dir`` and write the check results to ``audit.build_checks``.

    Pass the ``null_counts`` collected while loading the raw tables to avoid recomputing them.
    """
    spark, build = warehouse.spark, BuildResult()
    warehouse.describe(DESCRIPTIONS)
    source_dfs = run_concurrently(
        spark,
        (partial(attach_source, warehouse, data_dir, table) for table in STAGING_VIEWS),
    )
    relations = {
        table: df
        for table, df in zip(STAGING_VIEWS, source_dfs, strict=True)
        if df is not None
    }
    results = _check_raw_tables(relations, null_counts or {})
    build.findings += [results[check] for check in SOURCE_CHECKS]

    for view in filter(build.allows, STAGING_VIEWS.values()):
        try:
            relations[view.name] = register_view(warehouse, view)
        except (ContractError, AnalysisException) as error:
            log.error("%s cannot be staged: %s", view.parent, error)
            build.findings.append(
                CheckResult(Stage.STAGING, view.parent, None, "contract", None, False)
            )
    checks = [
        check
        for check in STAGING_CHECKS + CONVERSION_CHECKS
        if build.allows(STAGING_VIEWS[check.table])
    ]
    results |= _run_checks(
        [check for check in checks if check not in results], relations
    )
    build.findings += [results[check] for check in checks]
    report_check_results(warehouse, "build_checks", build.findings)

    for model in filter(build.allows, MODELS.values()):
        if model.layer == Layer.INTERMEDIATE:
            register_view(warehouse, model)
    row_counts = run_concurrently(
        spark,
        (
            partial(_publish_or_restore_mart, warehouse, mart, build.allows(mart))
            for mart in MARTS
        ),
    )
    build.row_counts = {
        mart.source_table: count for mart, count in zip(MARTS, row_counts, strict=True)
    }
    return build


def build_without_checks(warehouse: Warehouse, data_dir: str) -> None:
    """Copy the raw tables in ``data_dir`` into the warehouse and build every model, skipping data quality checks."""
    spark = warehouse.spark
    warehouse.describe(DESCRIPTIONS)
    source_dfs = {table: read_table(spark, data_dir, table) for table in STAGING_VIEWS}
    run_concurrently(
        spark,
        (
            partial(warehouse.table(Layer.RAW, table).replace, df)
            for table, df in source_dfs.items()
        ),
    )
    for model in MODELS.values():
        if model.is_view:
            register_view(warehouse, model)
    run_concurrently(
        spark,
        (
            partial(_publish_or_restore_mart, warehouse, mart, passed=True)
            for mart in MARTS
        ),
    )


def attach_source(warehouse: Warehouse, data_dir: str, table: str) -> DataFrame | None:
    """Register a raw table in the catalog without copying it. Returns its DataFrame, or None if it is missing."""
    path = find_table_path(warehouse.spark, data_dir, table)
    if path is None:
        return None
    df = read_with_file_schema(warehouse.spark, path)
    warehouse.attach(Layer.RAW, table, path, get_column_types(df))
    return df


def register_view(warehouse: Warehouse, model: Model) -> DataFrame:
    """Enforce a model's contract and register it in the catalog as a view over its parent."""
    return warehouse.create_view(
        model.layer,
        model.name,
        _parent(warehouse, model),
        _build_model_df(warehouse, model),
    )


def _parent(warehouse: Warehouse, model: Model) -> str:
    return warehouse.catalog_name(
        MODELS[model.parent].layer if model.parent in MODELS else Layer.RAW,
        model.parent,
    )


def _build_model_df(warehouse: Warehouse, model: Model) -> DataFrame:
    return enforce_contract(
        model, model.transform(warehouse.spark.table(_parent(warehouse, model)))
    )


def _check_raw_tables(
    tables: Mapping[str, DataFrame], null_counts: Mapping[ColumnRef, int]
) -> dict[Check, CheckResult]:
    """Run every check that can be evaluated on the raw columns. Checks shared by both stages run only once."""
    source_equivalents = {check: check for check in SOURCE_CHECKS}
    for table, df in tables.items():
        source_equivalents |= _as_source_checks(table, df)
    unique_checks = dict.fromkeys(source_equivalents.values())
    precomputed_checks = [
        check
        for check in unique_checks
        if check.kind == CheckType.NOT_NULL and check.field in null_counts
    ]
    results = {
        check: check.finding(null_counts[check.field]) for check in precomputed_checks
    }
    results |= _run_checks(
        [check for check in unique_checks if check not in results], tables
    )
    return {
        check: check.finding(results[source_check].failures)
        for check, source_check in source_equivalents.items()
    }


def _as_source_checks(table: str, df: DataFrame) -> dict[Check, Check]:
    """Map a table's staging checks on raw or passthrough columns to their equivalent source checks."""
    # A check may raise on a column whose type has drifted, so defer it until the view's contract is enforced.
    if not get_file_columns(table).items() <= get_column_types(df).items():
        return {}
    view = STAGING_VIEWS[table]
    source_columns = {
        ColumnRef(view.name, name): source
        for name, source in find_passthrough_columns(df, view.transform(df)).items()
    }
    source_columns |= {ColumnRef(table, name): name for name in df.columns}
    return {
        check: replace(
            check,
            stage=Stage.SOURCE,
            field=ColumnRef(table, source_columns[check.field]),
        )
        for check in STAGING_CHECKS + CONVERSION_CHECKS
        if check.field in source_columns and not check.parent
    }


def _run_checks(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> dict[Check, CheckResult]:
    """Run the checks. A check on a missing table or column fails without being run."""
    available_columns = {
        ColumnRef(name, column)
        for name, df in relations.items()
        for column in df.columns
    }
    runnable_checks = [
        check for check in checks if available_columns.issuperset(check.fields_read)
    ]
    results = dict(
        zip(runnable_checks, run_checks(runnable_checks, relations), strict=True)
    )
    return {check: results.get(check, check.finding(None)) for check in checks}


def _publish_or_restore_mart(
    warehouse: Warehouse, mart: Model, passed: bool
) -> int | None:
    """Overwrite a mart that passed its checks and return its row count; otherwise register its previous version."""
    table = warehouse.table(mart.layer, mart.name)
    if passed:
        return table.replace(_build_model_df(warehouse, mart)).facts["row_count"]
    table.register()
    return None

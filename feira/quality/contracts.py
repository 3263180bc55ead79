"""Schema contracts: validate column names and types against a declared schema before writing."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from feira.models.lineage import Model
from feira.storage.frames import get_column_types
from feira.storage.warehouse import Warehouse

OK = "ok"

REPORT_SCHEMA = (
    "candidate string, column_name string, declared_type string, actual_type string, verdict string,"
    " candidate_passes boolean"
)


class ContractError(ValueError):
    """Raised when a model's schema does not match its contract."""


class ColumnComparison(NamedTuple):
    column: str
    declared: str | None
    actual: str | None
    verdict: str


def compare_columns(
    declared: Mapping[str, str], df: DataFrame
) -> list[ColumnComparison]:
    """Return a comparison for every declared or actual column, ignoring column order and nullability."""
    actual = get_column_types(df)

    def get_status(column: str) -> str:
        if column not in actual:
            return "missing"
        if column not in declared:
            return "unexpected"
        return OK if declared[column] == actual[column] else "wrong_type"

    return [
        ColumnComparison(name, declared.get(name), actual.get(name), get_status(name))
        for name in {**declared, **actual}
    ]


def enforce_contract(model: Model, df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`ContractError` if it violates the model's contract (if any)."""
    if model.contract:
        violations = [
            comparison
            for comparison in compare_columns(model.contract, df)
            if comparison.verdict != OK
        ]
        if violations:
            raise ContractError(f"{model.name} breaks its contract: {violations}")
    return df


def publish_valid_candidates(
    warehouse: Warehouse, model: Model, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate candidate versions of a model against its contract and write only those that pass.

    Each valid candidate is written to ``<model>_<candidate>`` in the model's layer. Returns the
    validation results, which are also stored in the audit layer.
    """
    report_rows = []
    for name, df in candidates.items():
        comparisons = compare_columns(model.contract, df)
        is_valid = all(comparison.verdict == OK for comparison in comparisons)
        if is_valid:
            warehouse.table(model.layer, f"{model.name}_{name}").replace(df)
        report_rows += [(name, *comparison, is_valid) for comparison in comparisons]
    return warehouse.report(f"{model.name}_contract", report_rows, REPORT_SCHEMA)

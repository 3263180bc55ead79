"""Declarative data quality checks, evaluated with one scan per table and a single shuffle of values.

Each row emits the values the checks need, tagged with a count group ID (``tally``) and an index within that
group (``slot``). A row-level check has its own group and emits only failing rows. Checks on the same key share
a group: slot 0 counts the key's own rows, and each referencing column gets an additional slot. Aggregating by
``(tally, value)`` then evaluates every check without joining the tables to each other. Partial aggregation
before the shuffle prevents skew from hot keys or large numbers of nulls.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.numbers import whole_number
from feira.functions.times import parsed_time
from feira.operators.merging import union_all
from feira.storage.frames import create_local_df


class Stage(StrEnum):
    SOURCE = "source"
    STAGING = "staging"
    CONSTRAINT = "constraint"


class CheckType(StrEnum):
    NOT_NULL = "not_null"
    ACCEPTED_VALUES = "accepted_values"
    VALID_TIME = "valid_time"
    WHOLE_NUMBER = "whole_number"
    UNIQUE = "unique"
    PRIMARY_KEY = "primary_key"
    RELATIONSHIPS = "relationships"
    FOREIGN_KEY = "foreign_key"


# Check types that compare keys across rows; all others are row-level checks.
KEY_CHECK_TYPES = frozenset(
    {
        CheckType.UNIQUE,
        CheckType.PRIMARY_KEY,
        CheckType.RELATIONSHIPS,
        CheckType.FOREIGN_KEY,
    }
)

# Check types that count distinct failing values; all others count failing rows.
VALUE_CHECK_TYPES = frozenset({CheckType.UNIQUE, CheckType.ACCEPTED_VALUES})

CONVERSIONS = {CheckType.VALID_TIME: parsed_time, CheckType.WHOLE_NUMBER: whole_number}


class ColumnRef(NamedTuple):
    """A reference to a column in a relation (a raw table or a model)."""

    relation: str
    column: str


class CheckResult(NamedTuple):
    """The result of a check. ``failures`` is None if the check could not be run."""

    stage: str
    table_name: str
    column_name: str | None
    check_name: str
    failures: int | None
    passed: bool


CHECK_RESULT_SCHEMA = "stage string, table_name string, column_name string, check_name string, failures bigint, passed boolean"
_PLAN_SCHEMA = "tally int, slot int, check_no int, table_name string, column_name string, kind string, parent_table string"


@dataclass(frozen=True)
class Check:
    """A check on ``field``, reported under ``stage`` and the raw ``table`` the field originates from."""

    stage: Stage
    table: str
    kind: CheckType
    field: ColumnRef
    accepted: tuple[str | int, ...] = ()
    parent: ColumnRef | None = None

    @property
    def fields_read(self) -> tuple[ColumnRef, ...]:
        return (self.field, self.parent) if self.parent else (self.field,)

    def finding(self, failures: int | None) -> CheckResult:
        return CheckResult(
            self.stage,
            self.table,
            self.field.column,
            self.kind,
            failures,
            failures == 0,
        )


def run_checks(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> list[CheckResult]:
    """Run the checks and return one result per check."""
    if not checks:
        return []
    totals = (
        find_failing_values(checks, relations)
        .groupBy("check_no")
        .agg(F.count("*"), F.sum("row_count"))
        .collect()
    )
    failures = {
        check_no: (
            value_count if checks[check_no].kind in VALUE_CHECK_TYPES else row_count
        )
        for check_no, value_count, row_count in totals
    }
    return [
        check.finding(failures.get(check_no, 0))
        for check_no, check in enumerate(checks)
    ]


def find_failing_values(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check and failing ``value`` (as a string), with its ``row_count`` and check metadata."""
    slot_assignments = _assign_count_slots(checks)
    counts = _count_values(slot_assignments, relations)
    plan_rows = [
        (
            *slot_assignments[check],
            check_no,
            check.table,
            check.field.column,
            check.kind,
            check.parent and check.parent.relation,
        )
        for check_no, check in enumerate(checks)
    ]
    # The plan has one row per check, so it is always small enough to broadcast.
    plan = create_local_df(counts.sparkSession, plan_rows, _PLAN_SCHEMA)
    check_type = F.col("kind")
    key_count = F.col("rows")[0]
    has_value = F.isnotnull("value")
    is_failure = (
        F.when(F.isnotnull("parent_table"), has_value & (key_count == 0))
        .when(check_type == CheckType.UNIQUE, has_value & (key_count > 1))
        .when(check_type == CheckType.PRIMARY_KEY, ~has_value | (key_count > 1))
        .otherwise(True)
    )
    return (
        counts.join(F.broadcast(plan), "tally")
        .withColumn("row_count", F.get("rows", "slot"))
        .filter((F.col("row_count") > 0) & is_failure)
        .drop("tally", "slot", "rows")
    )


def _assign_count_slots(checks: Sequence[Check]) -> dict[Check, tuple[int, int]]:
    """Map each check to its count group ID and slot index."""
    count_groups: dict[ColumnRef | Check, list[ColumnRef]] = {}
    slot_assignments = {}
    for check in checks:
        key_column = check.parent or check.field
        group_key = key_column if check.kind in KEY_CHECK_TYPES else check
        slots = count_groups.setdefault(group_key, [key_column])
        if check.field not in slots:
            slots.append(check.field)
        slot_assignments[check] = (
            list(count_groups).index(group_key),
            slots.index(check.field),
        )
    return slot_assignments


def _count_values(
    slot_assignments: Mapping[Check, tuple[int, int]],
    relations: Mapping[str, DataFrame],
) -> DataFrame:
    """Aggregate by ``tally`` and ``value``, returning the row count for each slot in the ``rows`` array."""
    entries_by_relation = defaultdict(dict)
    for check, (group_id, slot) in slot_assignments.items():
        row_filter, value = _get_filter_and_value(check)
        entries_by_relation[check.field.relation][group_id, slot] = (
            F.when(row_filter, group_id),
            F.lit(slot),
            value,
        )
        if check.parent:
            entries_by_relation[check.parent.relation][group_id, 0] = (
                F.lit(group_id),
                F.lit(0),
                _cast_to_string(check.parent),
            )

    def unpivot_relation(relation: str) -> DataFrame:
        entries = entries_by_relation[relation].values()
        stack_expr = F.stack(
            F.lit(len(entries)), *(expr for entry in entries for expr in entry)
        )
        return relations[relation].select(stack_expr).toDF("tally", "slot", "value")

    slots = range(max(slot for _, slot in slot_assignments.values()) + 1)
    return (
        union_all(map(unpivot_relation, entries_by_relation))
        .filter(F.isnotnull("tally"))
        .groupBy("tally", "value")
        .agg(
            F.array(*(F.count_if(F.col("slot") == slot) for slot in slots)).alias(
                "rows"
            )
        )
    )


def _get_filter_and_value(check: Check) -> tuple[Column, Column]:
    """Return a check's row filter and the value expression to group by."""
    column_name = check.field.column
    if check.kind == CheckType.NOT_NULL:
        return F.isnull(column_name), F.lit("")
    if check.kind == CheckType.ACCEPTED_VALUES:
        return ~F.col(column_name).isin(*check.accepted), _cast_to_string(check.field)
    if check.kind in CONVERSIONS:
        return F.isnotnull(column_name) & F.isnull(
            CONVERSIONS[check.kind](column_name)
        ), _cast_to_string(check.field)
    return F.lit(True), _cast_to_string(check.field)


def _cast_to_string(field: ColumnRef) -> Column:
    return F.col(field.column).cast("string")

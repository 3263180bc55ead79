"""Helpers for aliasing columns and combining conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Return aliased columns for ``select`` or ``agg`` from ``name=column`` arguments."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*columns: ColumnLike) -> Column:
    return all_of(map(F.isnotnull, columns))


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases.items()),
        F.lit(otherwise),
    )

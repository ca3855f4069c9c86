"""Helpers for passing and aliasing columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for use in `select` and `agg`."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it in an array lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]

"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row regardless of how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and alias it to its original name, for rolling up partial aggregates."""
    return [F.sum(name).alias(name) for name in names]

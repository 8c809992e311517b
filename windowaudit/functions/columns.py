"""Helpers for functions that accept a column or its name."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

ColumnOrName = Column | str

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, as_column(value))))

"""Numeric parsing, flags, log transforms and binning. Invalid input yields null instead of raising an error."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign; overflow and input such as ``1,234`` or ``12.50`` yield null."""
    return text.try_cast(data_type)


def parse_decimal(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse decimal or scientific notation; other castable strings, such as ``NaN`` or ``1f``, yield null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_columns(*columns: Column) -> Column:
    """Sum the columns, returning null if any value is null or the sum overflows."""
    return reduce(F.try_add, columns)


def add_nullable(left: Column, right: Column) -> Column:
    """Add two columns, ignoring a null operand; return null if both are null or the sum overflows."""
    return (
        F.when(left.isNull(), right)
        .when(right.isNull(), left)
        .otherwise(F.try_add(left, right))
    )


def log_transform(column: Column, inverse: bool = False) -> Column:
    """Return the natural logarithm (null for non-positive values), or the exponential if ``inverse`` is true."""
    return F.exp(column) if inverse else F.log(column)


def log_if_positive(column: Column) -> Column:
    """Take the natural logarithm of positive values, leaving zero, negative and null values unchanged."""
    return F.when(column > 0, F.log(column)).otherwise(column)


def band(
    column: Column,
    edges: Sequence[float],
    labels: Sequence,
    include_lowest: bool = False,
) -> Column:
    """Return the label of the first bin ``(edge, next edge]`` containing the value, or null if it is out of range."""
    meets_lower_bound = column >= edges[0] if include_lowest else column > edges[0]
    bins = (
        F.when(column <= high, label)
        for (_, high), label in zip(pairwise(edges), labels, strict=True)
    )
    return F.when(meets_lower_bound, F.coalesce(*bins))

"""Functions for array columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(expr), func)[0]


def take_while(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the longest prefix of items that satisfy ``predicate``, treating a null result as false."""
    matches = F.transform(items, lambda item: F.coalesce(predicate(item), F.lit(False)))
    first_mismatch = F.array_position(F.array_append(matches, False), False)
    return F.slice(items, 1, first_mismatch.cast("int") - 1)


def one_hot(text: Column, levels: Sequence[str]) -> Column:
    """One-hot encode a string as an array with one double per level; null or unknown values give all zeros."""
    # Slice a constant array of zeros containing a single 1. Unlike a lambda per level, this supports codegen.
    num_levels = len(levels)
    template = collection_literal(
        [0] * (num_levels - 1) + [1] + [0] * num_levels, "array<double>"
    )
    position = F.coalesce(
        F.array_position(collection_literal(levels, "array<string>"), text).cast("int"),
        F.lit(0),
    )
    return F.slice(template, num_levels + 1 - position, num_levels)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return F.array_position(values, F.array_max(values)).cast("int") - 1


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array of doubles and constant weights."""
    return array_sum(
        F.zip_with(
            values,
            collection_literal(weights, "array<double>"),
            lambda value, weight: value * weight,
        )
    )

"""Apply small lookup tables as column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a top-level column, escaping ``name`` so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def collection_literal(
    value: Sequence | Mapping[str, object], data_type: str
) -> Column:
    """Encode a list or string-keyed dict as a single literal, keeping the query plan small for large collections."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup(column: Column, mapping: Mapping) -> Column:
    """Look up the column's value in ``mapping``, returning null if it is not found."""
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col, column)


def recode(column: Column, mapping: Mapping) -> Column:
    """Replace mapped values simultaneously, so values can be swapped; unmapped values are unchanged."""
    return F.coalesce(lookup(column, mapping), column)


def code_to_label(column: Column, labels: Mapping[object, str]) -> Column:
    """Map a code to its label, falling back to the code cast to a string."""
    return F.coalesce(lookup(column, labels), column.cast("string"))


def ordinal_encode(column: Column, levels: Sequence[str], start: int = 0) -> Column:
    """Encode a value as its index in ``levels``, counting from ``start``; unknown values become null."""
    return lookup(column, {level: index for index, level in enumerate(levels, start)})


def bucketize_ranges(column: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Return the one-based index of the first inclusive range containing the value; other values are unchanged."""
    buckets = (
        F.when(column.between(low, high), index)
        for index, (low, high) in enumerate(ranges, 1)
    )
    return F.coalesce(*buckets, column)


def switch(selector: Column, cases: Mapping[object, Column]) -> Column:
    """Return the expression in ``cases`` that matches the selector's value, or null if none matches."""
    return F.coalesce(
        *(F.when(selector == value, expr) for value, expr in cases.items()), F.lit(None)
    )

"""Strictly typed access to JSON.

Values are stored as variants, which preserve information that ``from_json`` loses: that ``"12"``
was a string, and whether a key was explicitly null or missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from almoner.functions.arrays import evaluate_once

JSON_OBJECT_TYPE = "map<string,variant>"


def parse_object(text: Column) -> Column:
    """Parse a string containing exactly one JSON object into a map, returning null for any other input."""
    # The parser stops after the first value, so append a sentinel and check that it comes next to rule out
    # trailing content. The sentinel is the input's own hash, so the input cannot forge it.
    sentinel = F.sha2(text, 256)

    def extract_single_object(values: Column) -> Column:
        is_single_value = F.try_variant_get(values, "$[1]", "string") == sentinel
        return F.when(
            is_single_value, F.try_variant_get(values, "$[0]", JSON_OBJECT_TYPE)
        )

    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return evaluate_once(parsed_array, extract_single_object)


def get_member(json_object: Column | str, key: str) -> Column:
    """Look up a key in a JSON object, returning SQL null if it is missing."""
    return F.try_element_at(json_object, F.lit(key))


def get_merged_member(left: Column | str, right: Column | str, key: str) -> Column:
    """Look up a key in two objects; ``right`` takes precedence, even if its value is a JSON null."""
    return F.coalesce(get_member(right, key), get_member(left, key))


def as_object(value: Column) -> Column:
    """Convert a JSON object to a map, returning null for any other value."""
    return F.try_variant_get(value, "$", JSON_OBJECT_TYPE)


def as_object_array(value: Column) -> Column:
    """Convert a JSON array to an array of maps; non-object elements and non-array input become null."""
    return F.try_variant_get(value, "$", f"array<{JSON_OBJECT_TYPE}>")


def as_scalar(value: Column, data_type: DataType) -> Column:
    """Read a JSON integer or string as ``data_type`` without coercion; return null on type mismatch or overflow."""
    json_type = "BIGINT" if isinstance(data_type, IntegralType) else "STRING"
    return F.when(
        F.schema_of_variant(value) == json_type,
        F.try_variant_get(value, "$", data_type.simpleString()),
    )

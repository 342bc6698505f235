"""Functions for cleaning and parsing string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.lookups import lookup
from almoner.functions.numbers import to_flag

# The only accepted checkbox values.
CHECKBOX_VALUES = {"true": "Yes", "1": "Yes", "false": "No", "0": "No"}


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def has_text(text: Column) -> Column:
    """Check whether the string contains any character other than Unicode whitespace."""
    return text.rlike(r"(?U)\S")


def blank_to_null(text: Column) -> Column:
    """Replace strings that are empty or only Unicode whitespace with null; other values are not trimmed."""
    return F.when(has_text(text), text)


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters: ``CO-OP'S 3RD`` becomes ``Co-Op'S 3Rd``."""
    # initcap only treats spaces as word boundaries, so temporarily insert one before each sequence of letters.
    spaced = F.regexp_replace(text, r"(\p{L}+)", " $1")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def clean_code(text: Column) -> Column:
    """Trim surrounding spaces from a code and convert it to upper case."""
    return F.upper(F.trim(text))


def contains_flag(text: Column, substring: str) -> Column:
    """Return 1 if the text contains ``substring`` (case-sensitive), otherwise 0."""
    return to_flag(text.contains(substring))


def extract_token(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first regex match, returning null if there is no match."""
    return empty_to_null(F.regexp_extract(text, pattern, 1))


def to_text(column: Column) -> Column:
    """Cast a value to a string, replacing null with the empty string."""
    return F.coalesce(column.cast("string"), F.lit(""))


def parse_checkbox(text: Column) -> Column:
    """Map a checkbox value to ``Yes`` or ``No``; values not in ``CHECKBOX_VALUES`` become null."""
    return lookup(text, CHECKBOX_VALUES)


def normalize_id(text: Column, width: int) -> Column:
    """Zero-pad a positive integer ID to ``width`` digits without truncating it; return null for anything else."""
    digits = extract_token(text, r"^0*([1-9][0-9]*)\z")
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(
        digits
    )


def base_name(path: Column) -> Column:
    """Return the part of a path or URL after the last slash."""
    return F.substring_index(path, "/", -1)


def id_from_path(path: Column) -> Column:
    """Return the part of the base name before the first underscore."""
    return F.substring_index(base_name(path), "_", 1)

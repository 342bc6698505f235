"""Column expression helpers for word-level text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, whitespace is only the space and the five ASCII control characters from tab to carriage return.
NON_WHITESPACE_PATTERN = r"\S+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would re-evaluate it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into one column per field, without re-evaluation by later filters or projections."""
    return F.inline(F.array(struct))


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def indices(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def elements_at(values: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` consecutive elements from index ``start``, with null for out-of-bounds indices."""
    return [
        F.get(values, start + offset if offset else start) for offset in range(length)
    ]


def ngram_hashes(words: Column, n: int) -> Column:
    """Return a 64-bit hash of each word n-gram, in order."""
    return F.transform(
        indices(F.size(words) - (n - 1)),
        lambda start: F.xxhash64(*elements_at(words, start, n)),
    )


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty without ``://``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end. Empty without ``://``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)

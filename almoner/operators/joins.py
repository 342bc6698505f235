"""Joins between a large table and a derived table whose size Catalyst cannot estimate in advance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from almoner.functions.lookups import quoted_col
from almoner.session import materialize

BROADCAST_BYTES = 64 << 20
_CELL_OVERHEAD = 16
# Bloom filter size in 64-bit words; gives a false positive rate of about 1% at ten million keys.
FILTER_WORDS = 1 << 21
_FILTER_BITS_PER_KEY = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame by scanning its data."""

    def payload_bytes(field: StructField):
        if isinstance(field.dataType, (StringType, BinaryType)):
            return F.octet_length(quoted_col(field.name))
        return (
            F.lit(0)
            if isinstance(field.dataType, AtomicType)
            else F.octet_length(F.to_json(quoted_col(field.name)))
        )

    row_count, *payload_sizes = df.agg(
        F.count("*"), *(F.sum(payload_bytes(field)) for field in df.schema)
    ).first()
    return row_count * len(payload_sizes) * _CELL_OVERHEAD + sum(
        size or 0 for size in payload_sizes
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the materialized DataFrame is small enough to broadcast."""
    broadcast_enabled = not materialized_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and estimate_size_bytes(materialized_df) <= BROADCAST_BYTES


def with_join_hint(materialized_df: DataFrame, is_small: bool) -> DataFrame:
    """Add a broadcast or sort-merge hint to the smaller, materialized side of a join.

    A broadcast avoids shuffling the large side, including its hot keys. Otherwise both sides are
    shuffled; because this side is a plain scan, adaptive execution can then split skewed partitions.
    """
    return F.broadcast(materialized_df) if is_small else materialized_df.hint("merge")


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Apply ``with_join_hint`` based on the measured size of the DataFrame."""
    return with_join_hint(materialized_df, fits_broadcast(materialized_df))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, then apply ``broadcast_if_small``."""
    return broadcast_if_small(materialize(df))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting any key (including null) with more than half an average partition's rows."""
    max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = materialize(df.groupBy(F.xxhash64(*keys).alias("_key")).count())
    skew_threshold = (
        key_counts_df.agg(F.sum("count")).first()[0] or 0
    ) // max_hot_keys + 1
    # Fewer than ``max_hot_keys`` keys can exceed the threshold, so they are safe to broadcast.
    hot_keys_df = key_counts_df.filter(F.col("count") > skew_threshold)
    hot_keys_df = F.broadcast(
        hot_keys_df.select(
            "_key", F.ceil(4 * F.col("count") / skew_threshold).alias("_salts")
        )
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.join(hot_keys_df, F.xxhash64(*keys) == F.col("_key"), "left")
            .drop("_key")
            .fillna({"_salts": 1})
        )

    hash_cols = [
        quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    salted_df = with_salt_count(df).withColumn(
        "_salts", F.pmod(F.xxhash64(F.lit(0), *hash_cols), F.col("_salts"))
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salts", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salts"], how).drop(
        "_salts"
    )


def join_evenly(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Run a skew-resistant inner, left, semi or anti join with a materialized lookup table.

    The join keys must have the same types on both sides. ``lookup_df`` is broadcast if it is small
    enough. Otherwise the keys of ``df`` are counted first and hot keys are salted, regardless of the
    session's adaptive execution settings. With ``is_small=False``, ``lookup_df`` is read only once and
    need not be materialized. A full join is then also supported, but a row with a hot key may
    additionally appear as unmatched.
    """
    is_small = fits_broadcast(lookup_df) if is_small is None else is_small
    if is_small or df.isStreaming:
        return df.join(with_join_hint(lookup_df, is_small), list(keys), how)
    return _salted_join(df, lookup_df, keys, how)


def mark_bloom_matches(
    df: DataFrame, listed: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column flagging rows whose key may be in ``listed``, without shuffling ``df``.

    Uses a Bloom filter, so there are a few false positives but no false negatives. The filter is
    broadcast as a table of at most ``FILTER_WORDS`` rows, regardless of the size of ``listed``.
    """
    word_index = F.pmod(F.xxhash64(*keys), F.lit(FILTER_WORDS))
    bit_positions = (F.hash(F.lit(seed), *keys) for seed in range(_FILTER_BITS_PER_KEY))
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = F.broadcast(
        listed.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        df.join(bloom_df, word_index == F.col("_word"), "left")
        .withColumn(name, might_match)
        .drop("_word", "_bits")
    )


def semi_join(df: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears in ``listed``, which may contain duplicates.

    If the keys are too large to broadcast, a Bloom filter removes most non-matching rows before the shuffle.
    """
    keys_df = materialize(listed.select(*keys).distinct())
    is_small = fits_broadcast(keys_df)
    candidates_df = (
        df
        if is_small
        else mark_bloom_matches(df, keys_df, keys, "_likely")
        .filter("_likely")
        .drop("_likely")
    )
    return candidates_df.join(
        with_join_hint(keys_df, is_small), list(keys), "left_semi"
    )


def _cast_keys_like(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [
        quoted_col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys
    ]


def anti_join(df: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not appear in ``listed``; rows with a null key are always kept."""
    return join_evenly(
        df,
        materialize(listed.select(*_cast_keys_like(df, keys)).distinct()),
        keys,
        "left_anti",
    )


def attach_columns(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the columns of ``other`` onto ``df`` using null-safe key equality."""
    right_df = other.withColumn("_attached", F.struct(*_cast_keys_like(df, keys))).drop(
        *keys
    )
    left_df = df.withColumn("_attached", F.struct(*map(quoted_col, keys)))
    return join_evenly(left_df, materialize(right_df), ["_attached"], "left").drop(
        "_attached"
    )

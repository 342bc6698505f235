"""Partition and materialize training data for iterative estimators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.features.assembly import FEATURES_COL, max_stored_features
from almoner.functions.lookups import quoted_col
from almoner.session import materialize

# Column holding a hash of the key, which gives the rows a deterministic pseudo-random order.
DRAW = "draw"
# Fold id for a model trained on all rows.
NO_FOLD = -1
MAX_SHARD_ROWS = 250_000
MAX_SHARD_BYTES = 16 << 20
# Approximate task launch overhead, expressed as the number of rows a task could process in that time.
_LAUNCH_COST_ROWS = 500


def choose_shard_count(num_rows: int, num_features: int = 1) -> int:
    """Choose the number of shards. The square root balances task launch overhead against the work per task."""
    min_shards = max(
        num_rows / MAX_SHARD_ROWS, 8 * num_rows * num_features / MAX_SHARD_BYTES
    )
    return max(2, round(math.sqrt(num_rows / _LAUNCH_COST_ROWS)), math.ceil(min_shards))


def build_training_set(
    df: DataFrame, key_cols: Sequence[str], label: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Shuffle ``features``, ``label``, ``draw`` and the ``keep`` columns into balanced shards and materialize them.

    A row's shard and position depend only on the unique key, ``key_cols``. Seeded sampling therefore gives the
    same model regardless of input partitioning, and losing an executor costs a re-read rather than a recomputation.
    """
    num_rows = df.count()
    if num_rows == 0:
        raise ValueError("there are no labelled rows to learn from")
    shuffled_df = (
        df.select(
            F.struct(*key_cols).alias("_key"),
            FEATURES_COL,
            label.cast("double").alias("label"),
            *keep,
        )
        .repartition(choose_shard_count(num_rows, max_stored_features(df)), "_key")
        .withColumn(DRAW, F.xxhash64("_key"))
        .sortWithinPartitions(DRAW, "_key")
    )
    return materialize(shuffled_df.drop("_key"))


def get_draw_column(df: DataFrame) -> Column:
    """Return the ``draw`` column of a training set, or a hash of all columns if ``df`` has none."""
    return (
        F.col(DRAW) if DRAW in df.columns else F.xxhash64(*map(quoted_col, df.columns))
    )


def sample_lowest_draws(df: DataFrame, sample_size: int) -> DataFrame:
    """Materialize the rows with the lowest ``draw``, in order. It is uniform, so a prefilter keeps the sort small."""
    hashed_df = df.withColumn(DRAW, get_draw_column(df))
    num_rows = df.count()
    oversample_fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(
        num_rows, 1
    )
    return materialize(
        hashed_df.filter(F.col(DRAW) / 2.0**64 + 0.5 <= oversample_fraction)
        .orderBy(DRAW)
        .limit(sample_size)
    )

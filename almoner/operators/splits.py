"""Deterministic random splits with exact sizes.

Rows are assigned using a hash of their key and the seed. Unlike ``randomSplit``, this does not
depend on row order or partitioning, so recomputing a partition cannot move a row to another split.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.ranking import number_rows

FIT, HOLDOUT = "fit", "holdout"


def _random_sort_key(keys: Sequence[str], seed: int) -> list[Column | str]:
    return [F.xxhash64(F.lit(seed), *keys), *keys]


def holdout_split(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Add a ``role`` column: ``holdout`` for the given fraction of rows (rounded up) and ``fit`` for the rest."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    indexed_df, row_count = number_rows(df, _random_sort_key(keys, seed), "_drawn")
    holdout_size = math.ceil(row_count * Fraction(str(fraction)))
    return indexed_df.withColumn(
        "role", F.when(F.col("_drawn") < holdout_size, HOLDOUT).otherwise(FIT)
    ).drop("_drawn")


def filter_by_role(df: DataFrame, role: str) -> DataFrame:
    """Return the rows with the given role."""
    return df.filter(F.col("role") == role)


def assign_folds(
    df: DataFrame,
    keys: Sequence[str],
    num_folds: int,
    seed: int = 1,
    stratify: str | None = None,
) -> DataFrame:
    """Add a ``fold`` column by assigning randomly ordered rows round-robin; the first folds get any remainder.

    With ``stratify``, the rows for each value of that column are also distributed evenly across folds.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    indexed_df, _ = number_rows(
        df, [*([stratify] if stratify else []), *_random_sort_key(keys, seed)], "_drawn"
    )
    return indexed_df.withColumn(
        "fold", F.pmod("_drawn", F.lit(num_folds)).cast("int")
    ).drop("_drawn")

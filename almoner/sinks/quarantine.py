"""Loads into size-limited columns: oversize rows are quarantined with a reason, never truncated."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, VarcharType

from almoner.functions.lookups import quoted_col
from almoner.session import store_with_metrics
from almoner.sinks.stored import StoredTable

ColumnLimits = Mapping[str, VarcharType | DecimalType]

TEXT_TOO_LONG = "text_too_long"
NUMBER_TOO_LARGE = "number_too_large"

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """The number of rows loaded into the target and the total number of input rows."""

    loaded: int
    total: int


def flag_oversize_rows(df: DataFrame, limits: ColumnLimits) -> DataFrame:
    """Add ``reason`` and ``oversize_column`` for the first value over its limit, checking text before numbers.

    Text length is measured in code points. Numbers are checked after rounding to the column's scale. Nulls always pass.
    """
    length_checks = (
        F.when(F.length(quoted_col(name)) > limit.length, name)
        for name, limit in limits.items()
        if isinstance(limit, VarcharType)
    )
    overflow_checks = (
        F.when(
            quoted_col(name).isNotNull() & quoted_col(name).try_cast(limit).isNull(),
            name,
        )
        for name, limit in limits.items()
        if isinstance(limit, DecimalType)
    )
    null_string = F.lit(None).cast("string")
    too_long_column = F.coalesce(*length_checks, null_string)
    overflow_column = F.coalesce(*overflow_checks, null_string)
    reason = F.when(too_long_column.isNotNull(), TEXT_TOO_LONG).when(
        overflow_column.isNotNull(), NUMBER_TOO_LARGE
    )
    return df.withColumns(
        {
            "reason": reason,
            "oversize_column": F.coalesce(too_long_column, overflow_column),
        }
    )


def filter_valid_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that passed ``flag_oversize_rows``, with only their original columns."""
    return flagged_df.filter(F.col("reason").isNull()).drop("reason", "oversize_column")


def commit_flagged_rows(
    flagged_df: DataFrame, target: StoredTable, quarantine: StoredTable, label: str
) -> None:
    """Write valid rows to the target and invalid rows to the quarantine, under the same label.

    The target is written last, so it changes only if everything else has succeeded. A retry with
    the same label supersedes any output from the previous attempt.
    """
    valid_df = target.conform(filter_valid_rows(flagged_df))
    quarantine.put(flagged_df.filter(F.col("reason").isNotNull()), label)
    target.put(valid_df, label)


def append_with_quarantine(
    df: DataFrame,
    limits: ColumnLimits,
    target: StoredTable,
    quarantine: StoredTable,
    label: str,
) -> LoadCounts:
    """Atomically append rows within the limits to the target, matching columns by name, and quarantine the rest."""
    count_exprs = {
        "loaded": F.count_if(F.col("reason").isNull()),
        "total": F.count("*"),
    }
    flagged_df, metrics = store_with_metrics(
        flag_oversize_rows(df, limits), "marked-rows", **count_exprs
    )
    counts = LoadCounts(**metrics)
    commit_flagged_rows(flagged_df, target, quarantine, label)
    log.info(
        "loaded %d of %d rows into %s; the rest are in %s",
        *counts,
        target.path,
        quarantine.path
    )
    return counts

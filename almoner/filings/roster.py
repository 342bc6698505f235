"""Build the roster of monitored organisations and match it against the yearly index of returns."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal, quoted_col
from almoner.functions.text import normalize_id
from almoner.operators.joins import fits_broadcast, join_evenly, prepare_lookup
from almoner.operators.ranking import latest_per_key
from almoner.session import materialize
from almoner.sources.delimited import read_by_position
from almoner.sources.tables import Files

EIN_DIGITS = 9
INDEX_ENCODING = "ISO-8859-1"
INDEX_TYPES = {
    "return_id": "bigint",
    "filing_type": "string",
    "ein": "string",
    "tax_period": "int",
    "sub_date": "string",
    "taxpayer_name": "string",
    "return_type": "string",
    "dln": "string",
    "object_id": "string",
}

log = logging.getLogger(__name__)


def get_applicant_tax_ids(
    organizations: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return distinct tax IDs per applicant ``org_id``, padded to nine digits in ``ein`` or else in ``invalid_ein``."""
    applicants = applications.select(F.col("org_id").alias("id")).distinct()
    normalized_ein = normalize_id(F.col("ein"), EIN_DIGITS)
    return (
        organizations.filter(F.col("ein").isNotNull())
        .join(applicants, "id", "left_semi")
        .select(
            F.trim("id"), normalized_ein, F.when(normalized_ein.isNull(), F.col("ein"))
        )
        .toDF("org_id", "ein", "invalid_ein")
        .distinct()
    )


@dataclass
class Roster:
    """Distinct ``org_id`` and ``ein`` pairs in ``rows``; ``size`` counts them and ``invalid`` counts dropped tax IDs."""

    rows: DataFrame
    size: int
    invalid: int

    @classmethod
    def build(cls, organizations: DataFrame, applications: DataFrame) -> Self:
        """Build the roster from organisations that applied for a grant and have a valid tax ID."""
        tax_ids = materialize(get_applicant_tax_ids(organizations, applications))
        valid_count, invalid_count = tax_ids.agg(
            F.count("ein"), F.count("invalid_ein")
        ).first()
        log.info(
            "the roster has %d organisations; %d tax ids were dropped as invalid",
            valid_count,
            invalid_count,
        )
        return cls(tax_ids.select("org_id", "ein").dropna(), valid_count, invalid_count)

    @cached_property
    def is_small(self) -> bool:
        """Whether the roster is small enough to broadcast. Computed once and reused across joins."""
        return fits_broadcast(self.rows)

    def match(self, df: DataFrame) -> DataFrame:
        """Inner join to the roster on ``ein``, adding ``org_id`` and yielding one row per matching organisation."""
        matched = join_evenly(df, self.rows, ["ein"], "inner", self.is_small)
        return matched.select(*map(quoted_col, df.columns), "org_id")

    def monitored(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``ein`` is on the roster."""
        return join_evenly(df, self.rows, ["ein"], "left_semi", self.is_small)


def read_index_files(
    spark: SparkSession, files: Files, multi_line: bool = False
) -> DataFrame:
    """Read index files by position using the declared schema, ignoring header names; identifiers remain strings."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in INDEX_TYPES.items())
    return read_by_position(spark, files, schema, INDEX_ENCODING, multi_line=multi_line)


def get_latest_per_period(matched_index: DataFrame) -> DataFrame:
    """Select the latest return per filing year, organisation and tax period, with the group size in ``candidates``."""
    keys = ["filing_year", "org_id", "tax_period"]
    order_by = ["return_id", "object_id"]
    return latest_per_key(
        matched_index.select(*keys, *order_by),
        keys,
        order_by,
        {"candidates": F.count("*")},
    )


def compute_filing_coverage(
    roster: Roster, index: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Summarise filings per organisation and year, with zero counts where nothing was filed."""
    entries = index.filter(F.col("filing_year").isin(*years))
    # Pre-filter only if the roster can be broadcast; a shuffle on tax ID would send a hot key to a single task.
    filtered_entries = roster.monitored(entries) if roster.is_small else entries
    filing_stats = filtered_entries.groupBy("ein", "filing_year").agg(
        F.count("*").alias("index_rows"),
        F.count_distinct("object_id").alias("documents"),
        F.max("tax_period").alias("last_tax_period"),
    )
    org_years = roster.rows.withColumn(
        "filing_year", F.explode(collection_literal(list(years), "array<int>"))
    )
    return (
        org_years.join(prepare_lookup(filing_stats), ["ein", "filing_year"], "left")
        .fillna(0, ["index_rows", "documents"])
        .select("org_id", *filing_stats.columns)
    )

"""Queries over individual XML returns from all filers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.filings.documents import with_object_id
from almoner.filings.fields import (
    AUDIT_FIELDS,
    FINANCIAL_FIELDS,
    GOVERNANCE_FIELDS,
    HEADER,
    Field,
    get_field_names,
    get_fields,
)
from almoner.filings.returns import (
    FULL,
    USABLE_STATUSES,
    extract_field_values,
    flatten_officers,
    has_status,
    extract_officers,
    parse_returns,
    read_field_map,
)
from almoner.operators.profile import approximate_distinct, value_ranges
from almoner.operators.quantiles import approximate_integer_quantiles
from almoner.operators.ranking import first_n
from almoner.session import materialize
from almoner.sinks.warehouse import Warehouse
from almoner.sources.tables import read_table

TOP_FILINGS_LIMIT = 20
QUARTILES = (0.25, 0.5, 0.75)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_object_id(
        read_table(spark, data_dir, "filing_files").select("file_path", "xml_text")
    )


def _parse_complete_returns(
    spark: SparkSession, data_dir: str, fields: Sequence[Field]
) -> DataFrame:
    returns = parse_returns(_read_documents(spark, data_dir), fields).filter(
        has_status(FULL)
    )
    return returns.drop("status", "failed_sections")


def filing_parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each return's parse status (complete, header-only, unsupported version or rejected) and the reason."""
    return parse_returns(_read_documents(spark, data_dir))


def filing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the normalized filer identity and tax period from every usable return."""
    returns = parse_returns(_read_documents(spark, data_dir), HEADER).filter(
        has_status(*USABLE_STATUSES)
    )
    return returns.select("file_path", "object_id", *get_field_names(HEADER))


def filing_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract revenue, expense and balance sheet amounts from full and short forms into a common schema."""
    return _parse_complete_returns(spark, data_dir, FINANCIAL_FIELDS)


def filing_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the conflict-of-interest, asset-diversion and audit fields from each complete return."""
    return _parse_complete_returns(spark, data_dir, GOVERNANCE_FIELDS + AUDIT_FIELDS)


def officer_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per officer on a compensation schedule, with 14 amount columns."""
    return extract_officers(_read_documents(spark, data_dir))


def flatten_officer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize officer rows with the filer's header and balance sheet, renaming columns for a database table."""
    return flatten_officers(
        _read_documents(spark, data_dir), {"person": "officer_name", "name": "org_name"}
    )


def extract_mapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract additional fields using the XML paths in the ``xml_extra`` config sheet."""
    fields = read_field_map(read_table(spark, data_dir, "config_sheets"), "xml_extra")
    return extract_field_values(
        _read_documents(spark, data_dir).drop("object_id"), fields
    )


def rebuild_filing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from document headers, for years that lack one, and export it as CSV partitioned by year."""
    returns = parse_returns(
        with_object_id(read_table(spark, data_dir, "filing_files")),
        get_fields("ein", "name"),
    )
    index = materialize(returns.select("filing_year", "ein", "object_id", "name"))
    Warehouse.scratch(spark).export(index, "filing_index", partition_by=["filing_year"])
    return index


def filing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null rate and value range of each financial field per form, to detect broken field mappings."""
    return value_ranges(
        filing_financials(spark, data_dir), ["form"], get_field_names(FINANCIAL_FIELDS)
    ).select(
        "form",
        F.col("column_name").alias("field_name"),
        F.col("row_count").alias("filings"),
        "missing",
        (F.col("missing") / F.col("row_count")).alias("missing_share"),
        "min_value",
        "max_value",
    )


def top_filings_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 filings by revenue for each form, breaking ties deterministically by file path."""
    output_columns = ("name", "total_rev", "total_exp", "net_assets")
    returns = _parse_complete_returns(
        spark, data_dir, get_fields(*output_columns)
    ).dropna(subset=["total_rev"])
    top_filings = first_n(
        returns, [F.desc("total_rev"), "file_path"], TOP_FILINGS_LIMIT, per=["form"]
    )
    return top_filings.select(
        "form", "place", "file_path", "object_id", *output_columns
    )


def approximate_revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quartiles per form and tax year in bounded memory."""
    returns = _parse_complete_returns(
        spark, data_dir, get_fields("tax_year", "total_rev")
    ).dropna(subset=["tax_year", "total_rev"])
    stats = returns.groupBy("form", "tax_year").agg(
        F.count("*").alias("filings"),
        approximate_integer_quantiles("total_rev", QUARTILES).alias("quartiles"),
    )
    return stats.select(
        "form",
        "tax_year",
        "filings",
        *(F.col("quartiles")[i].alias(f"q{i + 1}") for i in range(3)),
    )


def approximate_filer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct filer and document counts per year and return type, to size a load in advance."""
    return (
        read_table(spark, data_dir, "filing_index")
        .groupBy("filing_year", "return_type")
        .agg(
            F.count("*").alias("index_rows"),
            approximate_distinct(F.col("ein")).alias("filers"),
            approximate_distinct(F.col("object_id")).alias("documents"),
        )
    )

"""Fetch and parse responses from the JSON API, which returns an organisation and its filings for each tax ID."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from almoner.functions.arrays import take_while
from almoner.functions.json import (
    as_object,
    as_object_array,
    as_scalar,
    get_member,
    get_merged_member,
    parse_object,
)
from almoner.functions.text import extract_token
from almoner.operators.columns import harmonize_schemas
from almoner.session import temporary_conf
from almoner.sources.sheets import read_sheet
from almoner.sources.web import ResponseSource

SERVICE_URL = "https://api.filings.example/organizations/"
OK, NO_FILINGS = "ok", "no_filings"

# Keyed by API form type (0 = full form, 1 = short form, 2 = foundation): the mapping sheet column
# that lists the form's JSON keys, and the placeholder keys in that column that mean "no such field".
LAYOUT_COLUMNS = {0: "columns990", 1: "columns990ez", 2: "columns990pf"}
PLACEHOLDERS = {
    0: {"careofname", "address"},
    1: {"careofname", "address", "city", "state"},
    2: {"careofname", "address", "city", "state"},
}

PERIOD_KEYS = {
    "tax_prd": IntegerType(),
    "tax_prd_yr": IntegerType(),
    "formtype": IntegerType(),
}

# Default target schema for all three form types; callers can supply their own.
TARGET_TYPES = {
    "name": StringType(),
    "city": StringType(),
    "state": StringType(),
    "zip_code": StringType(),
    "tax_period": IntegerType(),
    "tax_year": IntegerType(),
    "form_type": IntegerType(),
    "updated": StringType(),
    "total_rev": LongType(),
    "total_exp": LongType(),
    "total_assets": LongType(),
    "total_liabilities": LongType(),
    "net_assets": LongType(),
    "grants_contrbtns": LongType(),
    "service_rev": LongType(),
    "salaries_exp": LongType(),
    "grants_paid_exp": LongType(),
    "tot_fundraising_exp": LongType(),
}

# Form type -> field name in the sheet -> JSON key, or None if the form has no such field.
FieldMapping = Mapping[int, Mapping[str, str | None]]


def extract_ein(url: Column, service_url: str = SERVICE_URL) -> Column:
    """Extract the tax ID from an API request URL, returning null for any other URL."""
    return extract_token(url, rf"^{re.escape(service_url)}([0-9]+)\.json\z")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``organization``, filing ``entries`` and ``outcome``; bad responses never fail the job."""
    # Duplicate keys are valid JSON, but the parser rejects them by default. The explode prevents repeated parsing.
    with temporary_conf(
        responses.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        parsed = responses.withColumn(
            "document", F.explode(F.array(parse_object(F.col("body"))))
        )
    document = F.col("document")
    with_entries = parsed.withColumn(
        "entries",
        F.explode(F.array(as_object_array(get_member(document, "filings_with_data")))),
    )
    outcome = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, "http_error")
        .when(document.isNull(), "bad_body")
        .when(F.array_size("entries") > 0, OK)
        .otherwise(NO_FILINGS)
    )
    organization = as_object(get_member(document, "organization"))
    return with_entries.withColumns(
        {"organization": organization, "outcome": outcome}
    ).drop("body", "document")


def fetch_documents(
    df: DataFrame, source: ResponseSource, service_url: str = SERVICE_URL
) -> DataFrame:
    """Send one request per distinct ``ein`` and parse the responses."""
    url = F.concat(F.lit(service_url), "ein", F.lit(".json"))
    responses = source(df.select("ein").distinct().withColumn("url", url))
    return parse_responses(responses.drop("url"))


def take_recent_entries(year: int) -> Column:
    """Return the leading entries whose tax period year is at least ``year - 1``.

    The API lists filings newest first, so this stops at the first older or undated entry.
    """
    return take_while(
        F.col("entries"),
        lambda entry: as_scalar(get_member(entry, "tax_prd_yr"), LongType())
        >= year - 1,
    )


def explode_recent_entries(documents: DataFrame, year: int) -> DataFrame:
    """Explode each successful response into one row per recent ``entry``, with its ``list_position``."""
    exploded_entries = F.posexplode(take_recent_entries(year)).alias(
        "list_position", "entry"
    )
    return documents.filter(F.col("outcome") == OK).select(
        "ein", "organization", exploded_entries
    )


def get_merged_value(
    key: str, data_type: DataType, entry: Column | str = "entry"
) -> Column:
    """Look up a key in the entry, falling back to its organisation; return null if missing or of another type."""
    return as_scalar(get_merged_member("organization", entry, key), data_type)


def read_field_mapping(config: DataFrame, sheet: str = "api_filings") -> FieldMapping:
    """Read the field mapping from a configuration sheet, replacing placeholder keys with ``None``."""
    rows = read_sheet(config, sheet)
    return {
        form: {
            row.field_name: None if row[column] in PLACEHOLDERS[form] else row[column]
            for row in rows
        }
        for form, column in LAYOUT_COLUMNS.items()
    }


def get_mapped_field_names(field_mapping: FieldMapping) -> list[str]:
    """Return the distinct field names of a mapping, in sheet order."""
    return list(dict.fromkeys(name for keys in field_mapping.values() for name in keys))


def harmonize_entries(
    entries: DataFrame,
    field_mapping: FieldMapping,
    target_types: Mapping[str, DataType] = TARGET_TYPES,
) -> DataFrame:
    """Conform entries to the ``target_types`` schema, keeping only the form types in ``field_mapping``."""

    def build_column(
        keys: Mapping[str, str | None], name: str, data_type: DataType
    ) -> Column:
        return (
            get_merged_value(keys[name], data_type)
            if keys.get(name)
            else F.lit(None).cast(data_type)
        )

    expressions = {
        form: {
            name: build_column(keys, name, data_type)
            for name, data_type in target_types.items()
        }
        for form, keys in field_mapping.items()
    }
    with_form_type = entries.withColumn(
        "formtype", get_merged_value("formtype", IntegerType())
    )
    return harmonize_schemas(
        with_form_type, F.col("formtype"), expressions, keep=["ein", "list_position"]
    )

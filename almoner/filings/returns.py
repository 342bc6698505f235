"""Validate XML returns and flatten them into columns, with one parse per document and no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.filings.fields import (
    BALANCE_SHEET_FIELDS,
    BUSINESS_NAME,
    FIRST_SUPPORTED_VERSION,
    FOUNDATION_FORM,
    FULL_FORM,
    HEADER,
    REQUIRED_SECTIONS,
    OFFICER_PATH,
    OFFICER_ELEMENT,
    OFFICER_TITLE,
    COMPENSATION_KEYS,
    PAY_SCHEDULE,
    PERSON_NAME,
    SCHEDULES,
    SHORT_FORM,
    Field,
    get_field_names,
    normalize_name,
)
from almoner.functions.lookups import switch
from almoner.functions.numbers import add_nullable, parse_integer
from almoner.functions.text import empty_to_null, extract_token
from almoner.sources.sheets import read_sheet
from almoner.sources.xml import get_element, get_element_text, parse_xml, xml_schema

REJECTED = "rejected"
UNSUPPORTED = "unsupported"
HEADER_ONLY = "header_only"
FULL = "full"
STATUSES = (REJECTED, UNSUPPORTED, HEADER_ONLY, FULL)
USABLE_STATUSES = (HEADER_ONLY, FULL)

_VERSION_ATTRIBUTE = "_returnVersion"
_OFFICER_PATHS = [
    f"{OFFICER_PATH}/{key}"
    for key in (PERSON_NAME, BUSINESS_NAME, OFFICER_TITLE, *COMPENSATION_KEYS.values())
]
_SECTION_PATHS = [
    f"{SCHEDULES[form]}/{section}"
    for form, sections in REQUIRED_SECTIONS.items()
    for section in sections
]


def has_status(*statuses: str) -> Column:
    """Check whether a parsed return has one of the given statuses."""
    return F.col("status").isin(*statuses)


def _missing_sections(form: str) -> Column:
    missing = (
        F.when(get_element(f"{SCHEDULES[form]}/{section}").isNull(), section)
        for section in REQUIRED_SECTIONS[form]
    )
    return empty_to_null(F.concat_ws(",", *missing))


def _extract_field(field: Field, schema: StructType) -> Column:
    if isinstance(field.path, str):
        text = F.when(F.col("supported"), get_element_text(schema, field.path))
    else:
        text = switch(
            F.col("filed_form"),
            {form: get_element_text(schema, path) for form, path in field.path.items()},
        )
    return field.read(text).alias(field.name)


def parse_returns(
    documents: DataFrame, fields: Sequence[Field] = (), officers: bool = False
) -> DataFrame:
    """Parse ``xml_text`` into ``status``, ``form``, ``failed_sections`` and the fields, preserving other columns.

    The first matching rule sets the status: ``rejected`` for malformed XML, ``unsupported`` for an
    old or missing version, ``header_only`` for a form whose financials are not extracted,
    ``rejected`` for a missing required section, otherwise ``full``. All fields are null for malformed
    and unsupported documents. If ``officers`` is true, the raw officer elements are added as an array.
    """
    paths = [path for field in fields for path in field.all_paths()]
    schema = xml_schema(
        values=[_VERSION_ATTRIBUTE, *(_OFFICER_PATHS if officers else ()), *paths],
        sections=[*SCHEDULES.values(), *_SECTION_PATHS],
        repeated={PAY_SCHEDULE, OFFICER_PATH} if officers else (),
    )
    version = extract_token(get_element(_VERSION_ATTRIBUTE), "^([0-9]{4})").cast("int")
    is_supported = (
        F.col("well_formed") & (version >= FIRST_SUPPORTED_VERSION)
    ).eqNullSafe(True)
    detected_form = F.coalesce(
        *(
            F.when(get_element(schedule).isNotNull(), form)
            for form, schedule in SCHEDULES.items()
        )
    )
    parsed = (
        parse_xml(documents, "xml_text", schema)
        .withColumn("supported", is_supported)
        .withColumn("filed_form", F.when(F.col("supported"), detected_form))
        .withColumn(
            "absent",
            switch(
                F.col("filed_form"),
                {form: _missing_sections(form) for form in REQUIRED_SECTIONS},
            ),
        )
    )

    form = F.when(F.col("filed_form").isin(*REQUIRED_SECTIONS), F.col("filed_form"))
    status = (
        F.when(~F.col("well_formed"), REJECTED)
        .when(~F.col("supported"), UNSUPPORTED)
        .when(form.isNull(), HEADER_ONLY)
        .when(F.col("absent").isNotNull(), REJECTED)
        .otherwise(FULL)
    )
    return parsed.select(
        *(name for name in documents.columns if name != "xml_text"),
        status.alias("status"),
        form.alias("form"),
        F.when(~F.col("well_formed"), "xml")
        .otherwise(F.col("absent"))
        .alias("failed_sections"),
        *(_extract_field(field, schema) for field in fields),
        *(
            [F.flatten(F.array_compact(get_element(OFFICER_PATH))).alias("officers")]
            if officers
            else ()
        ),
    )


def extract_officers(documents: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Explode each usable return's compensation schedule into one row per officer, with the return's ``fields``."""
    # XML element names cannot be escaped, so a substring filter safely skips parsing documents with no officers.
    candidates = documents.filter(F.col("xml_text").contains(OFFICER_ELEMENT))
    returns = parse_returns(candidates, fields, officers=True).filter(
        has_status(*USABLE_STATUSES)
    )
    officer_name = F.coalesce(
        empty_to_null(get_element(PERSON_NAME, "officer")),
        get_element(BUSINESS_NAME, "officer"),
    )
    return returns.select(
        "*", F.posexplode("officers").alias("officer_no", "officer")
    ).select(
        *(name for name in documents.columns if name != "xml_text"),
        "officer_no",
        normalize_name(officer_name).alias("person"),
        normalize_name(get_element(OFFICER_TITLE, "officer")).alias("title"),
        *(
            parse_integer(get_element(key, "officer")).alias(name)
            for name, key in COMPENSATION_KEYS.items()
        ),
        *get_field_names(fields),
    )


def flatten_officers(
    documents: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Build database-ready officer rows with ``total_pay`` and the filer's balance sheet and header, applying ``renames``."""
    filer_columns = get_field_names(BALANCE_SHEET_FIELDS + HEADER)
    officers = extract_officers(documents, BALANCE_SHEET_FIELDS + HEADER)
    total_pay = add_nullable(F.col("total_org"), F.col("total_rel")).alias("total_pay")
    reordered = officers.select(
        *(name for name in officers.columns if name not in filer_columns),
        total_pay,
        *filer_columns,
    )
    return reordered.toDF(
        *((renames or {}).get(name, name) for name in reordered.columns)
    )


def read_field_map(config: DataFrame, sheet: str) -> list[Field]:
    """Read text field definitions and their per-form XML paths from a configuration sheet."""
    sheet_columns = {
        FULL_FORM: "columns990",
        SHORT_FORM: "columns990ez",
        FOUNDATION_FORM: "columns990pf",
    }
    return [
        Field(
            row.field_name,
            {
                form: row[column]
                for form, column in sheet_columns.items()
                if row[column]
            },
        )
        for row in read_sheet(config, sheet)
    ]


def extract_field_values(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Unpivot the text fields of usable returns into ``field_name`` and ``value`` rows, dropping null values."""
    # Field names from a sheet may be duplicated or invalid as column names, so use positional aliases.
    aliased_fields = [
        Field(f"field_{i}", field.path, field.read) for i, field in enumerate(fields)
    ]
    entries = (
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.col(aliased_field.name).alias("value"),
        )
        for field, aliased_field in zip(fields, aliased_fields)
    )
    return (
        parse_returns(documents, aliased_fields)
        .filter(has_status(*USABLE_STATUSES))
        .select(
            *(name for name in documents.columns if name != "xml_text"),
            F.inline(F.array(*entries)),
        )
        .filter(F.col("value").isNotNull())
    )

"""Streaming jobs that update the filing tables from incoming XML returns and API responses.

None of these jobs uses a watermark, because returns can arrive months late and must still be processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from almoner.filings.documents import with_object_id
from almoner.filings.fields import get_fields
from almoner.filings.returns import FULL, USABLE_STATUSES, has_status, parse_returns
from almoner.filings.roster import Roster
from almoner.filings.service import (
    OK,
    PERIOD_KEYS,
    extract_ein,
    parse_responses,
    take_recent_entries,
    get_merged_value,
)
from almoner.operators.ranking import latest_per_key
from almoner.operators.rows import split_by
from almoner.session import cached
from almoner.sinks.keyed import UpsertTable
from almoner.sinks.stored import CompactingTable
from almoner.sinks.warehouse import Warehouse
from almoner.streaming.runner import store_batches

FILE_SCHEMA = (
    "file_path string, filing_year int, landed_at timestamp_ntz, xml_text string"
)
RESPONSE_SCHEMA = "url string, fetched_at timestamp_ntz, http_status int, body string"
LANDED_FILINGS_TABLE = "landed_filings"

_FINANCIAL_COLUMNS = ("total_rev", "total_exp", "net_assets")


def _upsert_batches(
    updates_df: DataFrame, target: UpsertTable, output_mode: str
) -> DataStreamWriter:
    return store_batches(
        updates_df,
        lambda batch_df, _: target.merge(batch_df),
        f"{target.table.path}/_progress",
        output_mode,
    )


def load_landed_filings(
    files_df: DataFrame, roster: Roster, warehouse: Warehouse
) -> DataStreamWriter:
    """Append the usable returns of monitored organisations to ``landed_filings`` and quarantine unusable files."""
    target = warehouse.table(LANDED_FILINGS_TABLE)
    quarantine = warehouse.table(f"{LANDED_FILINGS_TABLE}_quarantine")
    columns = (
        "file_path",
        "org_id",
        "object_id",
        "ein",
        "status",
        "name",
        "fiscal_year",
        *_FINANCIAL_COLUMNS,
        "landed_at",
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        usable_df, unusable_df = split_by(batch_df, has_status(*USABLE_STATUSES))
        with cached(batch_df):
            CompactingTable(quarantine).append(
                unusable_df.select(
                    "file_path", "landed_at", "status", "failed_sections"
                ),
                batch_label,
            )
            CompactingTable(target).append(
                roster.match(usable_df).select(*columns), batch_label
            )

    returns_df = parse_returns(
        with_object_id(files_df),
        get_fields("ein", "name", "fiscal_year", *_FINANCIAL_COLUMNS),
    )
    return store_batches(returns_df, write_batch, f"{target.path}/_progress")


def latest_filings_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table of each filer's latest financials per fiscal year.

    Upserts are ordered by the ``versions`` count, which increases monotonically for each key.
    """
    return UpsertTable(
        warehouse.table("latest_filings"), ["ein", "fiscal_year"], ["versions"]
    )


def track_latest_filings(files_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert into ``latest_filings``. State holds one row per key, and each micro-batch writes only updated keys."""
    target = latest_filings_table(warehouse)
    order_columns = ["object_id", "landed_at", "file_path"]
    returns_df = (
        parse_returns(
            with_object_id(files_df), get_fields(*target.keys, *_FINANCIAL_COLUMNS)
        )
        .filter(has_status(FULL))
        .dropna(subset=list(target.keys))
        .select(*target.keys, *order_columns, *_FINANCIAL_COLUMNS)
    )
    latest_df = latest_per_key(
        returns_df, target.keys, order_columns, {"versions": F.count("*")}
    )
    return _upsert_batches(latest_df.drop("landed_at"), target, "update")


def filing_counts_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table of file counts per landing day and parse status.

    Upserts are ordered by the ``files`` count, which increases monotonically for each key.
    """
    return UpsertTable(
        warehouse.table("filing_counts"), ["landed_day", "status"], ["files"]
    )


def count_landed_filings(files_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert running counts into ``filing_counts`` to monitor the data quality of incoming files."""
    counts_df = (
        parse_returns(files_df)
        .groupBy(F.col("landed_at").cast("date").alias("landed_day"), "status")
        .agg(
            F.count("*").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    return _upsert_batches(counts_df, filing_counts_table(warehouse), "update")


def _latest_responses_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.table("latest_answers"), ["ein"], ["fetched_at"])


def refresh_api_filings(
    responses_df: DataFrame, warehouse: Warehouse, year: int
) -> DataStreamWriter:
    """Upsert the latest successful response per EIN. Its filings share one row, so they are replaced atomically."""
    parsed_df = parse_responses(
        responses_df.withColumn("ein", extract_ein(F.col("url"))).dropna(subset=["ein"])
    )
    filings = F.transform(
        take_recent_entries(year),
        lambda entry: F.struct(
            *(
                get_merged_value(key, data_type, entry).alias(key)
                for key, data_type in PERIOD_KEYS.items()
            )
        ),
    )
    successful_df = parsed_df.filter(F.col("outcome") == OK).select(
        "ein", "fetched_at", filings.alias("filings")
    )
    return _upsert_batches(successful_df, _latest_responses_table(warehouse), "append")


def read_refreshed_api_filings(warehouse: Warehouse) -> DataFrame:
    """Return one row per recent filing in each EIN's latest successful response."""
    responses_df = _latest_responses_table(warehouse).read()
    exploded_df = responses_df.select(
        "ein", "fetched_at", F.posexplode("filings").alias("list_position", "filing")
    )
    return exploded_df.select("ein", "list_position", "fetched_at", "filing.*")

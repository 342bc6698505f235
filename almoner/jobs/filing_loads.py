"""Load filing years into the warehouse from XML returns or the JSON API."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.filings.current import AMENDMENT_ORDER, CURRENT_COLUMNS, PERIOD_KEY
from almoner.filings.documents import ArchiveStore, DocumentStore, FileStore
from almoner.filings.roster import Roster, read_index_files
from almoner.filings.service import (
    NO_FILINGS,
    OK,
    SERVICE_URL,
    TARGET_TYPES,
    FieldMapping,
    fetch_documents,
    get_mapped_field_names,
    read_field_mapping,
)
from almoner.filings.staging import FieldWidths, StagedReturns, stage_api_filings
from almoner.operators.joins import anti_join
from almoner.operators.rows import split_by
from almoner.session import materialize, store_with_metrics
from almoner.sinks.keyed import UpsertTable
from almoner.sinks.quarantine import filter_valid_rows
from almoner.sinks.warehouse import Table, Warehouse, log_sample_rows
from almoner.sources.archives import read_archive_folder
from almoner.sources.tables import Files, read_table
from almoner.sources.web import ResponseSource, recorded_response_source

SOURCES = ("xml", "api")
FIRST_FILING_YEAR = 2017
XML_FILINGS = "xml_filings"
API_FILINGS = "api_filings"
CURRENT_FILINGS = "current_filings"

StageCounts = dict[str, int]

log = logging.getLogger(__name__)


@dataclass
class FilingInputs:
    """Inputs for filing loads: the tables in ``data_dir``, unless overridden by ``tables``, files or a live API."""

    spark: SparkSession
    data_dir: str
    index_files: Files | None = None
    archive_folder: str | None = None
    service: ResponseSource | None = None
    service_url: str = SERVICE_URL
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    multi_line_index: bool = False

    def table(self, name: str) -> DataFrame:
        """Return an input table by name."""
        return (
            self.tables[name]
            if name in self.tables
            else read_table(self.spark, self.data_dir, name)
        )

    @cached_property
    def roster(self) -> Roster:
        """The roster of monitored organisations."""
        return Roster.build(self.table("organizations"), self.table("applications"))

    def index(self, year: int) -> DataFrame:
        """Return the index rows for a filing year."""
        if self.index_files is None:
            return self.table("filing_index").filter(F.col("filing_year") == year)
        index_df = read_index_files(self.spark, self.index_files, self.multi_line_index)
        return index_df.drop("file_path").withColumn("filing_year", F.lit(year))

    def archives(self) -> ArchiveStore:
        """Return the store of documents delivered in ZIP archives."""
        if self.archive_folder is None:
            return ArchiveStore(self.table("filing_archives"))
        return ArchiveStore(read_archive_folder(self.spark, self.archive_folder))

    def files(self) -> FileStore:
        """Return the store of documents delivered as individual files."""
        return FileStore(self.table("filing_files"))

    def layout(self) -> FieldMapping:
        """Return the configured field mapping for API filings."""
        return read_field_mapping(self.table("config_sheets"))

    def service_documents(self, completed_df: DataFrame | None = None) -> DataFrame:
        """Fetch and parse the API response for every EIN on the roster, except those in ``completed_df``."""
        pending_df = (
            self.roster.rows
            if completed_df is None
            else anti_join(self.roster.rows, completed_df, ["ein"])
        )
        source = self.service or recorded_response_source(self.table("web_responses"))
        return fetch_documents(pending_df, source, self.service_url)


def _batch_label(year: int) -> str:
    return f"filing_year-{year}"


def validate_years(years: Sequence[int]) -> None:
    """Raise ``ValueError`` if any year precedes the first year for which returns were published."""
    if any(year < FIRST_FILING_YEAR for year in years):
        raise ValueError(f"filing years start at {FIRST_FILING_YEAR}, not {min(years)}")


def _commit_batch(
    target: Table, flagged_df: DataFrame, label: str, **reports: DataFrame
) -> None:
    """Atomically write the valid rows, attaching the invalid rows as ``quarantine`` along with any reports."""
    quarantine_df = flagged_df.filter(F.col("reason").isNotNull())
    target.put(
        target.conform(filter_valid_rows(flagged_df)),
        label,
        {"quarantine": quarantine_df, **reports},
    )


def _preserve_create_dates(flagged_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Carry over the existing ``create_dt`` for rows that are already loaded and unchanged."""
    content = F.struct(*existing_df.drop("create_dt").columns).alias("content")
    first_dates_df = existing_df.groupBy(content).agg(
        F.min("create_dt").alias("first_dt")
    )
    joined_df = flagged_df.select("*", content).join(first_dates_df, "content", "left")
    return joined_df.withColumn(
        "create_dt", F.coalesce("first_dt", "create_dt")
    ).select(*flagged_df.columns)


def load_xml_years(
    warehouse: Warehouse,
    roster: Roster,
    index: DataFrame,
    document_store: DocumentStore,
    years: Sequence[int],
    run_time: datetime,
    refresh: bool = False,
    table: str = XML_FILINGS,
    source_as: str | None = None,
) -> dict[int, StageCounts]:
    """Load the years missing from the table, each atomically, and return their counts per stage.

    With ``refresh``, years already loaded are recomputed and overwritten, but unchanged rows keep their
    ``create_dt``. Oversize rows, skipped returns and unreadable archives do not fail the load; they
    are attached to the year's batch as ``quarantine``, ``skipped`` and ``unreadable``.
    ``source_as`` names an extra column that records each document's source archive or file.
    """
    validate_years(years)
    if refresh and table in warehouse.database_tables:
        raise ValueError(
            f"{table} cannot be refreshed, because a database table is only appended to"
        )
    target = warehouse.table(table)
    loaded_years = {year for year in years if target.has(_batch_label(year))}
    if loaded_years:
        log.info("%s already has the filing years %s", table, sorted(loaded_years))
    pending_years = sorted(set(years) if refresh else set(years) - loaded_years)
    if not pending_years:
        return {}
    staged = StagedReturns.build(
        roster, index, document_store, pending_years, run_time, target.limits()
    )
    counts = {}
    for year in pending_years:
        returns = staged.of_year(year)
        counts[year], flagged_df = returns.totals(), returns.offered(source_as)
        if year in loaded_years:
            flagged_df = materialize(
                _preserve_create_dates(
                    flagged_df, target.read().filter(F.col("filing_year") == year)
                )
            )
        _commit_batch(
            target,
            flagged_df,
            _batch_label(year),
            skipped=returns.unloaded(),
            unreadable=returns.unreadable,
        )
        log.info("filing year %d from XML: %s", year, counts[year])
    log_sample_rows(staged.unloaded, "the list of skipped returns")
    log_sample_rows(
        lambda: staged.unreadable, "the list of unreadable archives and members"
    )
    return counts


def report_failed_responses(
    warehouse: Warehouse, documents_df: DataFrame, year: int
) -> None:
    """Report the EINs whose API request failed, returned an unparseable response or listed no filings."""
    failed_df = documents_df.filter(F.col("outcome") != OK).select(
        "ein", "http_status", "outcome"
    )
    warehouse.report(failed_df, f"{API_FILINGS}_skipped", _batch_label(year))


def load_api_year(
    warehouse: Warehouse,
    inputs: FilingInputs,
    year: int,
    run_time: datetime,
    field_widths: FieldWidths | None = None,
) -> StageCounts:
    """Append a year's filings to ``api_filings`` for EINs not completed by an earlier run, and return the counts.

    A parseable response permanently completes an EIN, even if it lists no filings; all other EINs are
    retried on the next run. An outage therefore does not block the load, and reruns add no duplicates.
    Each run commits atomically with ``answers`` and ``quarantine`` attached, and its rows go to an audit CSV.
    """
    validate_years([year])
    target = warehouse.table(API_FILINGS)
    field_mapping = inputs.layout()
    is_completed = F.col("outcome").isin(OK, NO_FILINGS)
    run_no = next(
        number
        for number in count(1)
        if not target.has(f"{_batch_label(year)}.{number}")
    )
    completed_df = None
    if field_widths is None and (
        unused_fields := [
            name
            for name in get_mapped_field_names(field_mapping)
            if name not in TARGET_TYPES
        ]
    ):
        log.warning(
            "the sheet's fields %s are loaded only if their widths are declared",
            unused_fields,
        )
    if run_no > 1:
        completed_df = target.attached(
            "answers", lambda label: label.startswith(f"{_batch_label(year)}.")
        ).filter(is_completed)

    documents_df = materialize(inputs.service_documents(completed_df))
    staged_df = stage_api_filings(
        inputs.roster,
        documents_df,
        field_mapping,
        year,
        run_time,
        field_widths,
        target.limits(),
    )
    flagged_df, row_counts = store_with_metrics(
        staged_df, "staged-filings", found=F.count("*"), oversize=F.count("reason")
    )
    num_requested, num_failed = documents_df.agg(
        F.count("*"), F.count_if(~is_completed)
    ).first()
    if row_counts["found"] or run_no == 1:
        warehouse.export(
            flagged_df.drop("reason", "oversize_column"),
            f"{API_FILINGS}_{year}",
            run_time,
        )
    responses_df = documents_df.select("ein", "http_status", "outcome").withColumns(
        {"filing_year": F.lit(year), "run_no": F.lit(run_no)}
    )
    _commit_batch(
        target, flagged_df, f"{_batch_label(year)}.{run_no}", answers=responses_df
    )

    counts = {
        "roster": inputs.roster.size,
        "asked": num_requested,
        "failed": num_failed,
    }
    counts |= row_counts | {"loaded": row_counts["found"] - row_counts["oversize"]}
    log_sample_rows(
        lambda: responses_df.filter(F.col("outcome") != OK),
        "the list of answers without filings",
    )
    log.info("filing year %d from the service, run %d: %s", year, run_no, counts)
    return counts


def load_filings(
    warehouse: Warehouse,
    source: str,
    year: int,
    inputs: FilingInputs,
    run_time: datetime,
    refresh: bool = False,
    field_widths: FieldWidths | None = None,
) -> DataFrame:
    """Load a year from ``xml`` (supports ``refresh``) or ``api`` (supports ``field_widths``) and return the table."""
    if source.lower() == "xml":
        load_xml_years(
            warehouse,
            inputs.roster,
            inputs.index(year),
            inputs.archives(),
            [year],
            run_time,
            refresh,
        )
        return warehouse.table(XML_FILINGS).read()
    if source.lower() == "api":
        load_api_year(warehouse, inputs, year, run_time, field_widths)
        return warehouse.table(API_FILINGS).read()
    raise ValueError(f"the source must be one of {SOURCES}, not {source!r}")


def get_current_filings_table(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table that holds each organisation's current return per tax period."""
    return UpsertTable(warehouse.table(CURRENT_FILINGS), PERIOD_KEY, AMENDMENT_ORDER)


def merge_amendments(warehouse: Warehouse, filings_df: DataFrame, year: int) -> None:
    """Upsert one filing year of loaded returns into ``current_filings``, quarantining those with no tax period."""
    returns_df = filings_df.filter(F.col("filing_year") == year).select(
        *CURRENT_COLUMNS
    )
    valid_df, missing_period_df = split_by(returns_df, F.col("tax_period").isNotNull())
    quarantine_df = missing_period_df.withColumn("reason", F.lit("no_tax_period"))
    warehouse.report(quarantine_df, f"{CURRENT_FILINGS}_quarantine", _batch_label(year))
    get_current_filings_table(warehouse).merge(valid_df)

"""Load a filing year end to end from the publisher's URLs."""

import logging
from dataclasses import dataclass
from datetime import datetime
from itertools import count
from typing import NamedTuple

from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.filings.documents import MISSING, ArchiveStore, resolve_documents
from almoner.filings.listings import (
    ARCHIVE_URL,
    is_successful_response,
    extract_page_links,
)
from almoner.filings.roster import Roster, read_index_files
from almoner.functions.dates import format_minute_timestamp, timestamp_ntz_literal
from almoner.jobs.archive_downloads import (
    FAILED,
    download_archives,
    read_archive_manifest,
)
from almoner.jobs.filing_loads import StageCounts, validate_years, load_xml_years
from almoner.operators.bounded import create_local_df
from almoner.operators.rows import union_all
from almoner.session import materialize
from almoner.sinks.warehouse import Warehouse
from almoner.sources.downloads import FileSource
from almoner.sources.tables import resolve_file_system
from almoner.sources.web import ResponseSource

PUBLISHED_FILINGS = "published_filings"
RUNS = "published_filings_runs"
INDEX_DIR = "filing_index"

log = logging.getLogger(__name__)


class IndexUnavailableError(OSError):
    """Raised when the year's index, which the load requires, cannot be downloaded."""


@dataclass(frozen=True)
class PublisherConfig:
    """A year's index URL, a table of listing pages by ``url``, and the sources used to fetch pages and files."""

    index_url: str
    page_urls: DataFrame
    pages: ResponseSource
    files: FileSource
    archive_url: str = ARCHIVE_URL


class PublishedLoadResult(NamedTuple):
    """The load's counts per stage, and whether every page request and download succeeded."""

    counts: StageCounts
    is_complete: bool


def fetch_index(
    warehouse: Warehouse, publisher: PublisherConfig, year: int, run_time: datetime
) -> str:
    """Download the index to ``index_<year>.csv`` and return the path. An existing file gets a run timestamp suffix."""
    index_dir = warehouse.files(INDEX_DIR)
    download = publisher.files(
        create_local_df(warehouse.spark, [[publisher.index_url]], "url string"),
        index_dir,
    ).first()
    if download.error is not None:
        raise IndexUnavailableError(
            f"{publisher.index_url} was not served: {download.error}"
        )
    file_system, stem = resolve_file_system(f"{index_dir}/index_{year}")

    def is_unused_path(path: str) -> bool:
        return file_system.get_file_info(path).type == FileType.NotFound

    if not is_unused_path(f"{stem}.csv"):
        backup_paths = (
            f"{stem}_{format_minute_timestamp(run_time)}{f'.{attempt}' if attempt else ''}.csv"
            for attempt in count()
        )
        file_system.move(f"{stem}.csv", next(filter(is_unused_path, backup_paths)))
    file_system.move(resolve_file_system(download.file_path)[1], f"{stem}.csv")
    return f"{index_dir}/index_{year}.csv"


def load_published_year(
    warehouse: Warehouse,
    roster: Roster,
    publisher: PublisherConfig,
    year: int,
    run_time: datetime,
) -> PublishedLoadResult:
    """Fetch a year's index, listing pages and archives, and load the monitored returns into ``published_filings``.

    The previous year's archives are fetched only if a required document is missing from this year's.
    A missing index fails the run before anything is loaded. Failed pages and downloads are skipped
    without failing the run, and are attached as ``failures`` to the run's row in
    ``published_filings_runs``. A rerun downloads only archives that are not in the manifest, and
    refreshes the year while preserving unchanged rows.
    """
    validate_years([year])
    index_path = fetch_index(warehouse, publisher, year, run_time)
    raw_index_df = read_index_files(warehouse.spark, index_path, multi_line=True).drop(
        "file_path"
    )
    index_df = materialize(
        roster.monitored(raw_index_df).withColumn("filing_year", F.lit(year))
    )

    responses_df = materialize(
        publisher.pages(publisher.page_urls.select("url").distinct())
    )
    links_df = materialize(extract_page_links(responses_df, publisher.archive_url))
    error_message = F.format_string(
        "no page was served; the status is %s", "http_status"
    )
    failure_dfs = [
        responses_df.filter(~is_successful_response()).select(
            "url", error_message.alias("error")
        )
    ]

    def fetch_archives(archive_year: int) -> None:
        outcomes_df, _ = download_archives(
            warehouse,
            links_df,
            publisher.files,
            [archive_year],
            run_time,
            every_link=True,
        )
        failure_dfs.append(
            outcomes_df.filter(F.col("outcome") == FAILED).select(
                F.col("href").alias("url"), "error"
            )
        )

    fetch_archives(year)
    year_archives = ArchiveStore(
        read_archive_manifest(warehouse).filter(F.col("filing_year") == year)
    )
    if (
        not resolve_documents(index_df, year_archives, year)
        .filter(F.col("found_in") == MISSING)
        .isEmpty()
    ):
        fetch_archives(year - 1)

    all_archives = ArchiveStore(read_archive_manifest(warehouse))
    options = {"refresh": True, "table": PUBLISHED_FILINGS, "source_as": "archive_name"}
    counts = load_xml_years(
        warehouse, roster, index_df, all_archives, [year], run_time, **options
    )[year]
    failures_df = union_all(failure_dfs)
    is_complete = failures_df.isEmpty()
    run_summary = [
        year,
        is_complete,
        *(counts[stage] for stage in ("matched", MISSING, "loaded")),
    ]
    run_df = create_local_df(
        warehouse.spark,
        [run_summary],
        "filing_year int, run_complete boolean, matched long, missing long, loaded long",
    )
    runs_table = warehouse.table(RUNS)
    runs_table.put(
        run_df.withColumn("run_time", timestamp_ntz_literal(run_time)),
        f"run-{len(runs_table.parts()) + 1}",
        {"failures": failures_df},
    )
    if not is_complete:
        log.warning(
            "filing year %d is incomplete; what failed is attached to %s",
            year,
            runs_table.path,
        )
    return PublishedLoadResult(counts, is_complete)

"""Download published archives that are not yet in the warehouse."""

import logging
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.filings.listings import get_published_archives
from almoner.functions.dates import timestamp_ntz_literal
from almoner.operators.bounded import create_local_df
from almoner.operators.joins import anti_join, semi_join
from almoner.operators.rows import split_by, union_all
from almoner.session import materialize, store_with_metrics
from almoner.sinks.warehouse import Warehouse, log_sample_rows
from almoner.sources.downloads import FileSource

ARCHIVES_TABLE = "filing_archives"
MANIFEST_SCHEMA = (
    "archive_name string, filing_year int, landed_at timestamp_ntz, "
    "href string, file_path string, size_bytes bigint, digest string"
)
HELD = "held"
DOWNLOADED = "downloaded"
FAILED = "failed"

log = logging.getLogger(__name__)


class DownloadResult(NamedTuple):
    """Each published archive's ``outcome``, size and digest or ``error``, and whether all downloads succeeded."""

    archives: DataFrame
    is_complete: bool


def read_archive_manifest(warehouse: Warehouse) -> DataFrame:
    """Read the manifest of downloaded files, which lets an ``ArchiveStore`` read only the members it needs."""
    manifest = warehouse.table(ARCHIVES_TABLE)
    return (
        manifest.read()
        if manifest.parts()
        else create_local_df(warehouse.spark, [], MANIFEST_SCHEMA)
    )


def _fetch_archives(
    links_df: DataFrame, source: FileSource, output_dir: str, every_link: bool
) -> DataFrame:
    """Download each archive from its lowest-sorting link; with ``every_link``, try the others in order on failure."""
    requests_df = materialize(get_published_archives(links_df))
    fetched_df = requests_df.join(
        source(requests_df.select(F.col("href").alias("url")), output_dir),
        F.col("href") == F.col("url"),
    )
    retryable_df, finished_df = split_by(
        fetched_df, F.col("error").isNotNull() & (F.col("links") > 1)
    )
    if not every_link or retryable_df.isEmpty():
        return fetched_df
    fallback_links_df = anti_join(
        semi_join(links_df, retryable_df, ["archive_name"]), retryable_df, ["href"]
    )
    return union_all(
        [
            finished_df,
            _fetch_archives(
                materialize(fallback_links_df), source, output_dir, every_link
            ),
        ]
    )


def download_archives(
    warehouse: Warehouse,
    links_df: DataFrame,
    source: FileSource,
    years: Collection[int] | None,
    run_time: datetime,
    every_link: bool = False,
) -> DownloadResult:
    """Download the archives linked for ``years`` (all years if None) and register them in ``filing_archives``.

    Archives already in the manifest are skipped. A run's files are committed atomically, with its
    ``outcomes`` attached. Failed downloads and those from an interrupted run are retried on the next run.
    """
    manifest = warehouse.table(ARCHIVES_TABLE)
    existing_df = read_archive_manifest(warehouse).select(
        "archive_name", "size_bytes", "digest"
    )
    year_links_df = (
        links_df
        if years is None
        else links_df.filter(F.col("filing_year").isin(*years))
    )
    year_links_df = materialize(
        year_links_df.select("archive_name", "href", "filing_year").distinct()
    )
    fetched_df = _fetch_archives(
        year_links_df.join(existing_df, "archive_name", "left_anti"),
        source,
        warehouse.files(ARCHIVES_TABLE),
        every_link,
    )

    has_failed = F.col("error").isNotNull()
    skipped_df = (
        get_published_archives(year_links_df)
        .join(existing_df, "archive_name")
        .withColumn("outcome", F.lit(HELD))
    )
    published_df = union_all(
        [
            skipped_df,
            fetched_df.withColumn(
                "outcome", F.when(has_failed, FAILED).otherwise(DOWNLOADED)
            ),
        ]
    )
    stored_df, counts = store_with_metrics(
        published_df, "downloads", failed=F.count_if(has_failed)
    )
    outcomes_df = stored_df.select(
        "archive_name",
        "href",
        "filing_year",
        "outcome",
        "size_bytes",
        "digest",
        "error",
    )

    downloaded_df = stored_df.filter(F.col("outcome") == DOWNLOADED).withColumn(
        "landed_at", timestamp_ntz_literal(run_time)
    )
    report_df = outcomes_df.withColumns(
        {
            "run_time": timestamp_ntz_literal(run_time),
            "run_complete": F.lit(not counts["failed"]),
        }
    )
    entries_df = downloaded_df.to(StructType.fromDDL(MANIFEST_SCHEMA))
    manifest.put(
        entries_df, f"download-{len(manifest.parts()) + 1}", {"outcomes": report_df}
    )
    if counts["failed"]:
        log.warning("the run is incomplete: %d downloads failed", counts["failed"])
        log_sample_rows(
            lambda: outcomes_df.filter(has_failed), "the list of failed downloads"
        )
    return DownloadResult(outcomes_df, not counts["failed"])

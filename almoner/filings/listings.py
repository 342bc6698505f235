"""Parse the publisher's download pages and find archives that have not been downloaded yet."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import base_name
from almoner.operators.joins import anti_join
from almoner.sources.web import extract_links, get_latest_responses

LISTING_URL = "https://www.filings.example/downloads"
ARCHIVE_URL = "https://files.filings.example/xml/"


def is_successful_response() -> Column:
    """Check whether a response has HTTP status 200 and a non-null body."""
    return F.col("http_status").eqNullSafe(200) & F.col("body").isNotNull()


def extract_latest_archive_links(
    responses: DataFrame, listing_url: str = LISTING_URL, archive_url: str = ARCHIVE_URL
) -> DataFrame:
    """Apply ``extract_page_links`` to the latest saved response for each listing page."""
    return extract_page_links(
        get_latest_responses(responses.filter(F.col("url").startswith(listing_url))),
        archive_url,
    )


def extract_page_links(
    responses: DataFrame, archive_url: str = ARCHIVE_URL
) -> DataFrame:
    """Extract links matching ``<archive_url><year>/...zip`` from successful responses."""
    pages = responses.filter(is_successful_response()).select(
        F.col("url").alias("page_url"), "body"
    )
    pattern = rf"(?s)^{re.escape(archive_url)}([0-9]{{4}})/.*zip\z"
    return extract_links(pages, "body", pattern).withColumns(
        {
            "filing_year": F.regexp_extract("href", pattern, 1).cast("int"),
            "archive_name": base_name(F.col("href")),
        }
    )


def get_published_archives(links: DataFrame) -> DataFrame:
    """Return one row per ``archive_name``, with its minimum ``href`` and the link count in ``links``."""
    return links.groupBy("archive_name").agg(
        F.min("href").alias("href"),
        F.min_by("filing_year", "href").alias("filing_year"),
        F.count("*").alias("links"),
    )


def find_missing_archives(links: DataFrame, stored_archives: DataFrame) -> DataFrame:
    """Return the published archives that are not in ``stored_archives``."""
    return anti_join(get_published_archives(links), stored_archives, ["archive_name"])


def with_archive_urls(archives: DataFrame, archive_url: str = ARCHIVE_URL) -> DataFrame:
    """Add each archive's download ``url`` and rename ``file_bytes`` to ``body``."""
    url = F.concat(F.lit(archive_url), "filing_year", F.lit("/"), "archive_name")
    return archives.withColumn("url", url).withColumnRenamed("file_bytes", "body")

"""Fetch recorded or live HTTP responses and extract links from HTML pages."""

import html
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.operators.joins import semi_join
from almoner.operators.partitions import expand_rows
from almoner.operators.ranking import latest_per_key
from almoner.session import materialize

# Takes a DataFrame with a unique ``url`` per row and adds ``http_status`` and ``body``, both null without a response.
ResponseSource = Callable[[DataFrame], DataFrame]
# Requests one URL and returns the status and body.
Transport = Callable[[str], tuple[int | None, str | None]]

RETRY_DELAYS = (1.0, 4.0)
# No response, Too Many Requests, and Service Unavailable.
RETRYABLE_STATUSES = (None, 429, 503)

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
# Comments, scripts and tags are consumed whole, so nothing inside them is matched as an anchor.
_ANCHOR_HREF_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
    rf"|a(?=[\s/])(?>{_ATTRIBUTE})*?[\s/]*+href\s*+=\s*+((?>{_VALUE}))(?:{_ATTRIBUTE})*+[\s/]*+>"
    rf"|[a-z][^\s/>]*+(?:{_ATTRIBUTE})*+)"
)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per URL by ``fetched_at``, even if it failed and an older one succeeded."""
    return latest_per_key(
        responses.select("url", "fetched_at", "http_status", "body"),
        ["url"],
        ["fetched_at"],
    )


def recorded_response_source(responses: DataFrame) -> ResponseSource:
    """Return an offline source backed by a DataFrame of recorded responses."""

    def fetch_responses(requests: DataFrame) -> DataFrame:
        latest_df = get_latest_responses(semi_join(responses, requests, ["url"]))
        return requests.join(latest_df.drop("fetched_at"), "url", "left")

    return fetch_responses


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str | None]:
    """Send a single GET request and return the status and decoded body, which is None on an HTTP error."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as http_error:
        return http_error.code, None


def http_response_source(
    transport: Transport = http_get,
    connections: int = 8,
    pauses: Sequence[float] = RETRY_DELAYS,
) -> ResponseSource:
    """Return a source that calls the live service with at most ``connections`` concurrent tasks.

    Timeouts, connection errors and retryable statuses are retried once per delay in ``pauses`` (seconds).
    Responses are materialized, so downstream stages and executor loss do not repeat the requests.
    """

    def fetch_with_retries(request: dict) -> list[dict]:
        for delay in (0, *pauses):
            time.sleep(delay)
            try:
                status, body = transport(request["url"])
            except (OSError, HTTPException):
                status, body = None, None
            if status not in RETRYABLE_STATUSES:
                break
        return [request | {"http_status": status, "body": body}]

    def fetch_responses(requests: DataFrame) -> DataFrame:
        schema = StructType(
            [*requests.schema, *StructType.fromDDL("http_status int, body string")]
        )
        return materialize(
            expand_rows(
                requests.repartition(connections, "url"), fetch_with_retries, schema
            )
        )

    return fetch_responses


def extract_links(pages: DataFrame, html_col: str, pattern: str) -> DataFrame:
    """Explode ``html_col`` into one row per anchor whose decoded ``href`` matches the pattern.

    Duplicate links are kept. ``link_no`` numbers each page's matching links from 0 in document order.
    """

    @F.pandas_udf("array<string>")
    def decode_entities(href_arrays: pd.Series) -> pd.Series:
        return href_arrays.map(
            lambda hrefs: [href and html.unescape(href) for href in hrefs],
            na_action="ignore",
        )

    raw_hrefs = F.array_remove(
        F.regexp_extract_all(html_col, F.lit(_ANCHOR_HREF_PATTERN), 2), ""
    )
    unquoted_hrefs = F.transform(
        raw_hrefs,
        lambda value: F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2"),
    )
    other_cols = [name for name in pages.columns if name != html_col]
    hrefs_df = pages.select(
        *other_cols, F.explode(F.array(unquoted_hrefs)).alias("hrefs")
    )
    hrefs_with_entities = F.transform(
        "hrefs", lambda href: F.when(href.contains("&"), href)
    )
    decoded_df = hrefs_df.withColumn("decoded", decode_entities(hrefs_with_entities))
    hrefs = F.zip_with(
        "decoded", "hrefs", lambda decoded, href: F.coalesce(decoded, href)
    )
    matching_hrefs = F.filter(hrefs, lambda href: href.rlike(pattern))
    return decoded_df.select(
        *other_cols, F.posexplode(matching_hrefs).alias("link_no", "href")
    )

"""Stream downloads from tasks to shared storage, keeping only each file's path, size and digest in a table.

Each attempt writes once to a unique directory, with no rename. A file is committed only when a table
references it, so orphaned files from failed tasks are never read and existing files are never overwritten.
"""

import hashlib
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from http.client import HTTPException
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.operators.joins import semi_join
from almoner.session import materialize
from almoner.sources.tables import resolve_file_system, qualify_path
from almoner.sources.web import RETRY_DELAYS, RETRYABLE_STATUSES

# Takes distinct ``url``s and an output directory; returns one ``DOWNLOAD_SCHEMA`` row per URL with a file or ``error``.
FileSource = Callable[[DataFrame, str], DataFrame]
# Yields the content of one URL in chunks, and raises ``DownloadError`` if the download fails or is incomplete.
StreamFetcher = Callable[[str], Iterable[bytes]]

DOWNLOAD_SCHEMA = (
    "url string, file_path string, size_bytes bigint, digest string, error string"
)

_CHUNK_BYTES = 1 << 20
_MAX_FILENAME_LENGTH = 200


class DownloadError(Exception):
    """A download failed. ``status`` is the HTTP error status, or None if no complete response was received."""

    def __init__(self, reason: object, status: int | None = None):
        super().__init__(str(reason))
        self.status = status


def http_stream(url: str, timeout: float = 30.0) -> Iterator[bytes]:
    """Send a single GET request and yield the response body in chunks."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            yield from iter(lambda: response.read(_CHUNK_BYTES), b"")
            if remaining_bytes := getattr(response, "length", None):
                raise DownloadError(
                    f"the connection ended {remaining_bytes} bytes early"
                )
    except urllib.error.HTTPError as http_error:
        raise DownloadError(http_error, http_error.code) from http_error
    except (OSError, HTTPException, ValueError) as error:
        raise DownloadError(error) from error


def _save_file(url: str, chunks: Iterable[bytes], output_dir: str) -> dict:
    """Write chunks to a file named after the URL's last segment. Storage errors fail the task, not just the download."""
    filename = (
        quote(url.rpartition("/")[2], safe="")[-_MAX_FILENAME_LENGTH:].strip(".")
        or "file"
    )
    attempt_dir = f"{output_dir}/{uuid.uuid4().hex}"
    (file_system, parent_dir), digest, size = (
        resolve_file_system(attempt_dir),
        hashlib.sha256(),
        0,
    )
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(
            f"{parent_dir}/{filename}", compression=None
        ) as file:
            for chunk in chunks:
                digest.update(chunk)
                size += file.write(chunk)
    except DownloadError:
        file_system.delete_dir(parent_dir)
        raise
    return {
        "url": url,
        "file_path": f"{attempt_dir}/{filename}",
        "size_bytes": size,
        "digest": digest.hexdigest(),
    }


def _save_files(
    df: DataFrame, save_fn: Callable[[str, Iterator[dict]], dict]
) -> DataFrame:
    """Call ``save_fn`` on each group of consecutive rows with the same ``url``, returning ``DOWNLOAD_SCHEMA`` rows."""
    schema = StructType.fromDDL(DOWNLOAD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def save_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url, rows in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("url"),
        ):
            yield pa.RecordBatch.from_pylist([save_fn(url, rows)], arrow_schema)

    return df.mapInArrow(save_partition, schema)


def http_file_source(
    fetcher: StreamFetcher = http_stream,
    connections: int = 8,
    pauses: Sequence[float] = RETRY_DELAYS,
) -> FileSource:
    """Return a source that downloads with at most ``connections`` concurrent tasks, each buffering one chunk.

    Interrupted downloads and retryable statuses are retried from the start, once per delay in ``pauses`` (seconds).
    """

    def download(requests: DataFrame, output_dir: str) -> DataFrame:
        output_dir = qualify_path(requests.sparkSession, output_dir)

        def fetch_with_retries(url: str, _: Iterator[dict]) -> dict:
            for delay in (0, *pauses):
                time.sleep(delay)
                try:
                    return _save_file(url, fetcher(url), output_dir)
                except DownloadError as exc:
                    error = str(exc)
                    if exc.status not in RETRYABLE_STATUSES:
                        break
            return {"url": url, "error": error}

        return materialize(
            _save_files(
                requests.select("url").repartition(connections), fetch_with_retries
            )
        )

    return download


def recorded_file_source(files: DataFrame) -> FileSource:
    """Return an offline source backed by ``url`` and ``body`` rows. A file may span rows, ordered by ``part_no``."""
    sort_cols = ["url", "part_no"] if "part_no" in files.columns else ["url"]

    def download(requests: DataFrame, output_dir: str) -> DataFrame:
        output_dir = qualify_path(requests.sparkSession, output_dir)
        parts_df = semi_join(files.select(*sort_cols, "body"), requests, ["url"])
        if len(sort_cols) > 1:
            parts_df = parts_df.repartition("url").sortWithinPartitions(*sort_cols)
        saved_df = _save_files(
            parts_df,
            lambda url, rows: _save_file(
                url, map(itemgetter("body"), rows), output_dir
            ),
        )
        error = F.when(F.col("file_path").isNull(), "nothing is recorded for this URL")
        return materialize(
            requests.select("url")
            .join(saved_df, "url", "left")
            .withColumn("error", error)
        )

    return download

"""Tests for downloading files and loading filings from published URLs, using a fake publisher."""

import csv
import hashlib
import io
import tracemalloc
from datetime import datetime
from pathlib import Path

import pytest

from almoner.filings.listings import ARCHIVE_URL
from almoner.filings.roster import INDEX_TYPES
from almoner.jobs.archive_downloads import (
    ARCHIVES_TABLE,
    download_archives,
    read_archive_manifest,
)
from almoner.jobs.filing_loads import FilingInputs
from almoner.jobs.published_loads import (
    PUBLISHED_FILINGS,
    RUNS,
    IndexUnavailableError,
    PublisherConfig,
    load_published_year,
)
from almoner.operators.bounded import create_local_df
from almoner.sources import downloads
from almoner.sources.downloads import (
    DownloadError,
    http_stream,
    http_file_source,
    recorded_file_source,
)
from almoner.sources.web import http_response_source
from tests import plain_filings as plain
from tests.support import (
    assert_same_rows,
    collect_records,
    crash_before_write,
    read_table_records,
    build_zip,
)

RUN_TIME = datetime(2024, 9, 30)
LATER = datetime(2024, 10, 1, 8, 5)


def to_local_path(location):
    return Path(location.removeprefix("file:"))


def urls_df(spark, *urls):
    return create_local_df(spark, zip(urls), "url string")


def fake_source(files, request_log=None):
    """Return a source that serves ``files`` by URL, fails mid-stream on None entries and optionally logs requests."""

    def stream(url):
        if request_log:
            with open(request_log, "a") as log_file:
                log_file.write(f"{url}\n")
        if url not in files:
            raise DownloadError("not found", 404)
        yield b"half" if files[url] is None else files[url]
        if files[url] is None:
            raise DownloadError("broken off")

    return http_file_source(stream, connections=2, pauses=[0])


def test_download_is_streamed_in_bounded_memory(tmp_path):
    (tmp_path / "large.zip").write_bytes(content := bytes(range(256)) * 200_000)
    url = (tmp_path / "large.zip").as_uri()
    tracemalloc.start()
    saved = downloads._save_file(url, http_stream(url), str(tmp_path / "held"))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak < len(content) / 8
        and to_local_path(saved["file_path"]).read_bytes() == content
    )
    assert (saved["size_bytes"], saved["digest"]) == (
        len(content),
        hashlib.sha256(content).hexdigest(),
    )
    with pytest.raises(DownloadError):
        list(http_stream((tmp_path / "absent.zip").as_uri()))


def test_only_interrupted_downloads_are_retried_and_leave_no_partial_file(
    spark, tmp_path
):
    source = fake_source(
        {"x/cut.zip": None, "x/..": b"1", "x/a%2F b?.gz": b"2"}, tmp_path / "requests"
    )
    results = source(
        urls_df(spark, "x/cut.zip", "x/gone.zip", "x/..", "x/a%2F b?.gz"),
        str(tmp_path / "held"),
    ).collect()
    assert {
        row.url: row.error or to_local_path(row.file_path).read_bytes()
        for row in results
    } == {
        "x/cut.zip": "broken off",
        "x/gone.zip": "not found",
        "x/..": b"1",
        "x/a%2F b?.gz": b"2",
    }
    requested_urls = (tmp_path / "requests").read_text().splitlines()
    assert (
        requested_urls.count("x/cut.zip"),
        len(requested_urls),
        len(list((tmp_path / "held").glob("*/*"))),
    ) == (2, 5, 2)


def test_recorded_file_is_reassembled_from_parts(spark, tmp_path):
    rows = [("a", 2, b"c"), ("b", 0, b"-"), ("a", 1, b"ab")]
    parts = create_local_df(spark, rows, "url string, part_no int, body binary")
    missing, saved = (
        recorded_file_source(parts)(urls_df(spark, "a", "A"), str(tmp_path))
        .orderBy("url")
        .collect()
    )
    assert missing.error and to_local_path(saved.file_path).read_bytes() == b"abc"


def test_downloads_skip_existing_archives_and_retry_failures(spark, warehouse):
    link_rows = [
        (name, name, year) for name, year in zip("abcd", (2020, 2021, 2021, 2019))
    ]
    links = create_local_df(
        spark, link_rows * 2, "archive_name string, href string, filing_year int"
    )

    def download(files):
        archives, is_complete = download_archives(
            warehouse, links, fake_source(files), [2020, 2021], RUN_TIME
        )
        return [row.outcome for row in sorted(archives.collect())], is_complete

    assert download({"a": b"", "b": None}) == (
        ["downloaded", "failed", "failed"],
        False,
    )
    with crash_before_write(ARCHIVES_TABLE):
        download({"b": b"lost"})
    assert download(dict.fromkeys("abcd", b"new")) == (
        ["held", "downloaded", "downloaded"],
        True,
    )
    manifest_paths = [
        to_local_path(row.file_path)
        for row in read_archive_manifest(warehouse).collect()
    ]
    assert sorted((path.name, path.read_bytes()) for path in manifest_paths) == [
        ("a", b""),
        ("b", b"new"),
        ("c", b"new"),
    ]


def build_index_file(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [INDEX_TYPES, *([row.get(name) for name in INDEX_TYPES] for row in rows)]
    )
    return buffer.getvalue().encode("latin-1", "replace")


def make_publisher(spark, files, links, request_log, pages=("listing",)):
    listing_html = "".join(f'<a href="{link}">' for link in links)
    response_source = http_response_source(
        lambda url: (200, listing_html) if url == "listing" else (503, None),
        1,
        pauses=(),
    )
    return PublisherConfig(
        "index",
        urls_df(spark, *pages),
        response_source,
        fake_source(files, request_log),
    )


def test_rerun_completes_published_year_by_retrying_only_failed_downloads(
    spark, small_data_dir, warehouse, tmp_path
):
    index = [
        row
        for row in read_table_records(small_data_dir, "filing_index")
        if row["filing_year"] == 2021
    ]
    archive_rows = read_table_records(small_data_dir, "filing_archives")
    archives = {
        f"{ARCHIVE_URL}{row['filing_year']}/{row['archive_name']}": row["file_bytes"]
        for row in archive_rows
    }
    largest_url = max(
        (url for url in archives if "/2021/" in url), key=lambda url: len(archives[url])
    )
    dead_mirror = largest_url.replace("/2021/", "/2021/0-gone/")
    links = [*archives, *archives, dead_mirror]
    files = archives | {"index": build_index_file(index)}
    roster = FilingInputs(spark, small_data_dir).roster
    target = warehouse.table(PUBLISHED_FILINGS)

    flaky_publisher = make_publisher(
        spark, files | {largest_url: None}, links, None, ["listing", "down"]
    )
    first_run = load_published_year(warehouse, roster, flaky_publisher, 2021, RUN_TIME)
    assert {
        row.url for row in warehouse.table(RUNS).attached("failures").collect()
    } == {"down", largest_url}
    second_run = load_published_year(
        warehouse,
        roster,
        make_publisher(spark, files, links, tmp_path / "asked"),
        2021,
        LATER,
    )
    assert (first_run.is_complete, second_run.is_complete) == (False, True)
    assert (tmp_path / "asked").read_text().split() == [
        "index",
        dead_mirror,
        largest_url,
    ]
    assert (
        first_run.counts["missing"] > second_run.counts["missing"]
        and first_run.counts["matched"] == second_run.counts["matched"]
    )

    def simulate_csv_round_trip(row):
        string_columns = (name for name in INDEX_TYPES if isinstance(row[name], str))
        return row | {
            name: row[name].encode("latin-1", "replace").decode("latin-1") or None
            for name in string_columns
        }

    loaded = collect_records(target.read().drop("archive_name"))
    expected = plain.get_loaded_rows(
        small_data_dir, plain.select_archived_copies(small_data_dir), [2021]
    )
    assert_same_rows(
        [row | {"create_dt": RUN_TIME} for row in loaded],
        list(map(simulate_csv_round_trip, expected)),
    )
    assert {row["create_dt"] for row in loaded} == {RUN_TIME, LATER}
    index_files = sorted(
        path.name
        for path in to_local_path(warehouse.files("filing_index")).glob("*.csv")
    )
    assert index_files == ["index_2021.csv", "index_2021_10_01_2024_08_05.csv"]


def test_previous_year_is_fetched_only_if_needed_and_missing_index_changes_nothing(
    spark, small_data_dir, warehouse, tmp_path
):
    roster = FilingInputs(spark, small_data_dir).roster
    current_year_url = f"{ARCHIVE_URL}2021/own.zip"
    index = build_index_file(
        [
            {
                "ein": roster.rows.first().ein,
                "object_id": "1",
                "taxpayer_name": 'Two\r\n"lines" é',
            }
        ]
    )
    files = {
        "index": index,
        current_year_url: build_zip([("1_public.xml", "<Return/>")]),
    }
    links = [current_year_url, f"{ARCHIVE_URL}2020/old.zip"]
    assert load_published_year(
        warehouse,
        roster,
        make_publisher(spark, files, links, tmp_path / "asked"),
        2021,
        LATER,
    )[1]
    with pytest.raises(IndexUnavailableError):
        load_published_year(
            warehouse, roster, make_publisher(spark, {}, links, None), 2021, LATER
        )
    assert (tmp_path / "asked").read_text().split() == ["index", current_year_url]
    loaded = (
        warehouse.table(PUBLISHED_FILINGS)
        .read()
        .select("taxpayer_name", "archive_name")
        .distinct()
    )
    assert loaded.collect() == [('Two\r\n"lines" é', "own.zip")]
    assert (
        to_local_path(warehouse.files("filing_index")) / "index_2021.csv"
    ).read_bytes() == index

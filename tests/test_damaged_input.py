"""Fuzz tests that randomly corrupt valid inputs. Corrupt input must never fail a job or be accepted as valid."""

import io
import json
import random
import zipfile

from pyspark.sql import functions as F

from almoner.filings import fields
from almoner.filings.returns import parse_returns
from almoner.filings.service import parse_responses
from almoner.operators.bounded import create_local_df
from almoner.sources.archives import list_members, unpack
from almoner.sources.workbooks import read_workbooks
from tests.plain_filings import parse_return
from tests.support import (
    files_df,
    select_fields,
    collect_records,
    read_table_records,
    build_zip,
)


def generate_corrupted_copies(originals, fragments, count, start=0):
    """Yield copies with a random fragment inserted after ``start``, or replacing a short span or the whole tail."""
    rng = random.Random(0)
    for _ in range(count):
        original = rng.choice(originals)
        offset = rng.choice(
            [
                rng.randint(start, len(original)),
                rng.randint(len(original) - 60, len(original)),
            ]
        )
        suffix = original[offset + rng.choice([0, 0, 1, 1, 4, len(original)]) :]
        yield original[:offset] + rng.choice(fragments) + suffix


def test_corrupt_return_parsing_matches_strict_xml_parser(spark, small_data_dir):
    root = '<Return returnVersion="2018v1">'
    texts = (
        file["xml_text"] for file in read_table_records(small_data_dir, "filing_files")
    )
    originals = [
        root + text[text.index("<ReturnHeader") :]
        for text in texts
        if "<ReturnHeader" in text
    ]
    fragments = [
        "",
        "<",
        ">",
        "&",
        "/",
        '"',
        " ",
        "\0",
        "7",
        "]]>",
        "<!--",
        "<!-- -->",
        "&amp;",
        "&#0;",
        "<a>",
        "</a>",
    ]
    texts = list(generate_corrupted_copies(originals, fragments, 3000, start=len(root)))
    documents = create_local_df(spark, enumerate(texts), "number int, xml_text string")
    parsed = collect_records(
        parse_returns(documents, fields.HEADER + fields.FINANCIAL_FIELDS)
        .orderBy("number")
        .drop("number")
    )
    for text, actual in zip(texts, parsed, strict=True):
        assert [actual] == select_fields([parse_return(text)], *actual), text


def test_corrupt_response_detection_matches_strict_json_parser(spark):
    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    original = json.dumps(
        {
            "organization": {"name": "É \\ x"},
            "filings_with_data": [{"tax_prd_yr": 2021, "a": None}] * 2,
        }
    )
    bodies = list(
        generate_corrupted_copies(
            [original], ["", *'{}[]",:\\ \n\t\0-.e0', "//", "null"], 2000
        )
    )
    responses = create_local_df(
        spark,
        ((body, body, 200) for body in bodies),
        "sent string, body string, http_status int",
    )
    for row in parse_responses(responses).select("sent", "outcome").collect():
        assert (row.outcome != "bad_body") == is_json_object(row.sent), row.sent


CORRUPT_BYTE_FRAGMENTS = [
    b"",
    b"\0",
    b"\1",
    b"\x09",
    b"\x80",
    b"\xff",
    b"\xff\xff\xff\xff",
]


def test_corrupt_archives_produce_original_text_or_null(spark):
    members = [("a", "first " * 9), ("b", "second")]
    originals = [
        build_zip(members, method)
        for method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2)
    ]
    rows = (
        (str(n), 2021, content)
        for n, content in enumerate(
            generate_corrupted_copies(originals, CORRUPT_BYTE_FRAGMENTS, 3000)
        )
    )
    members_df = list_members(
        create_local_df(
            spark, rows, "archive_name string, filing_year int, file_bytes binary"
        )
    )
    unpacked = unpack(
        members_df.withColumn("wanted", F.col("member_name").isNotNull())
    ).collect()
    assert len({row.archive_name for row in unpacked}) == 3000
    assert {row.text for row in unpacked} == {None, *dict(members).values()}


def test_corrupt_workbooks_produce_rows_or_an_error_but_never_both(
    spark, small_data_dir
):
    [report] = (
        file
        for file in read_table_records(small_data_dir, "inbox_files")
        if file["file_path"].endswith(".xlsx")
    )
    workbook = zipfile.ZipFile(io.BytesIO(report["file_bytes"]))
    parts = {name: workbook.read(name) for name in workbook.namelist()}
    contents = list(
        generate_corrupted_copies(
            [build_zip(parts.items())], CORRUPT_BYTE_FRAGMENTS, 300
        )
    )
    for name, part in parts.items():
        contents += [
            build_zip((parts | {name: corrupt_part}).items())
            for corrupt_part in generate_corrupted_copies(
                [part], [*CORRUPT_BYTE_FRAGMENTS, b"9" * 12, b"x"], 25
            )
        ]
    rows = read_workbooks(
        spark,
        files_df(spark, {str(n): content for n, content in enumerate(contents)}),
        [7],
    )
    per_file = (
        rows.groupBy("file_path")
        .agg(F.count("error") > 0, F.count("cells") > 0)
        .collect()
    )
    assert {tuple(row[1:]) for row in per_file} == {(True, False), (False, True)}

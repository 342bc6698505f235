"""Test CSV records that span lines and input splits against Python's csv module. All files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.jobs.csv_loads import load_csv
from almoner.operators.bounded import create_local_df
from almoner.session import temporary_conf
from almoner.sources import records
from almoner.sources.delimited import read_by_header, read_by_position
from almoner.sources.tables import read_table
from tests.support import (
    write_files,
    files_df,
    get_shuffled_columns,
)

EDGE_CASE_VALUES = [
    'say "hi"',
    '"',
    "a\nb",
    "\n\nid,note\n1,x\n",
    "a\r",
    "\r\n",
    " NA ",
    "NA",
    "\\",
    '\\"',
    "é😀",
    '",\n"',
    "#",
]


def set_max_partition_bytes(spark, size):
    return temporary_conf(spark, "spark.sql.files.maxPartitionBytes", str(size))


def parse_csv(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def read_records_by_split(content, split_size):
    """Read the records after the header split by split, deriving each initial quote state from the previous split."""
    raw_records, in_quotes = [], False
    for start in range(0, len(content), split_size):
        end = start + split_size if start + split_size < len(content) else None
        split = {
            "file_path": "made-up",
            "file_bytes": content,
            "start": start,
            "end": end,
            "in_quotes": in_quotes,
        }
        for batch in records._read_records(
            split, start, end, start == 0 or in_quotes, multi_line=True
        ):
            raw_records += batch.to_pylist()
        in_quotes = records._compute_quote_transitions(split)[0][
            "from_inside" if in_quotes else "from_outside"
        ]
    return raw_records


@settings(max_examples=1500, deadline=None)
@given(st.text('a,"\n', min_size=1, max_size=40), st.integers(1, 12), st.integers(1, 9))
def test_records_match_csv_module_for_any_split_and_block_size(
    text, split_size, block_bytes
):
    terminated_text = text.removesuffix("\n") + "\n"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(records, "_BLOCK_BYTES", block_bytes)
        patch.setattr(records, "_READ_ON_BYTES", block_bytes)
        if parse_csv(terminated_text + "end")[-1] != ["end"]:
            with pytest.raises(ValueError, match="not closed"):
                read_records_by_split(text.encode(), split_size)
        else:
            actual = [
                parse_csv(record.decode() + "\n")
                for record in read_records_by_split(text.encode(), split_size)
            ]
            assert actual == [[row] for row in parse_csv(terminated_text)[1:]]


def test_quote_not_closed_within_max_record_bytes_raises(monkeypatch):
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 100)
    with pytest.raises(ValueError, match="not closed"):
        read_records_by_split(b'header\n"' + b"line\n" * 50_000 + b'"\n', 50)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_multiline_fields_are_read_across_splits_without_shuffling_data(
    spark, tmp_path, line_end
):
    rng = random.Random(0)
    notes = [
        rng.choice(EDGE_CASE_VALUES) * rng.choice([1, 1, 2, 300]) for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_STRINGS).writerows(
        [("ID", "note"), *enumerate(notes)]
    )
    content = f'{buffer.getvalue()}300,a 5" disk{line_end}301,"last"'.encode(
        "utf-8-sig"
    )
    expected = [*enumerate(notes), (300, 'a 5" disk'), (301, "last")]
    schema = "id int, note string"
    input_dir = write_files(
        tmp_path, {"a.csv": content, "again.csv.gz": gzip.compress(content)}
    )
    with set_max_partition_bytes(spark, 97):
        by_header_df = read_by_header(
            spark, input_dir, schema, missing=[""], multi_line=True
        )
        by_position_df = read_by_position(
            spark, f"{input_dir}/a.csv", schema, multi_line=True
        )
    from_table_df = read_by_header(
        spark, files_df(spark, {"a.csv": content}), missing=[""], multi_line=True
    )
    assert sorted(by_header_df.drop("file_path").collect()) == sorted(expected * 2)
    assert (
        sorted(by_position_df.drop("file_path").collect())
        == sorted(from_table_df.drop("file_path").collect())
        == expected
    )
    assert get_shuffled_columns(by_header_df) <= {
        "file_path",
        "start",
        "end",
        "from_outside",
        "from_inside",
        "in_quotes",
    }


def test_single_line_mode_reads_one_row_per_line_without_shuffling_data(
    spark, tmp_path
):
    df = read_by_header(
        spark,
        write_files(tmp_path, {"a.csv": b'id,note\n1,"a\nb"\n2,c'}),
        "id string, note string",
    )
    assert sorted(df.drop("file_path").collect()) == [
        ("1", '"a'),
        ("2", "c"),
        ('b"', None),
    ]
    assert get_shuffled_columns(df) <= {"file_path", "start", "end", "in_quotes"}


@pytest.mark.parametrize(
    "files",
    [{}, {"a.csv": b"", "b.csv": b"note,id", "_SUCCESS": b"x\ny"}],
    ids=["none", "empty"],
)
def test_load_csv_creates_empty_table_when_directory_has_no_records(
    warehouse, tmp_path_factory, files
):
    input_dir = write_files(tmp_path_factory.mktemp("files"), files)
    assert load_csv(warehouse, "notes", input_dir, "id int, note string") == (0, 0)
    assert warehouse.table("notes").read().dtypes == [("id", "int"), ("note", "string")]


def test_load_csv_resolves_columns_by_name_and_quarantines_type_mismatches(
    spark, warehouse
):
    warehouse.table("notes").replace(
        create_local_df(spark, [("kept", 0)], "note string, id bigint")
    )
    source_df = files_df(spark, {"a.csv": b'Note,other,ID\nNA,x,1\n"",x,""\nbad,x,one'})
    assert load_csv(warehouse, "notes", source_df, "id int, note string") == (3, 2)
    assert set(warehouse.table("notes").read().collect()) == {
        ("kept", 0),
        ("NA", 1),
        (None, None),
    }
    assert warehouse.table("notes").attached("quarantine").collect() == [
        ("a.csv", "one", "bad", "id")
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [(b"id\n1", "column note"), (b'id,note\n1,"cut', "not closed")],
)
def test_load_csv_writes_nothing_on_missing_column_or_truncated_file(
    spark, warehouse, content, complaint
):
    with pytest.raises(Exception, match=complaint):
        load_csv(
            warehouse,
            "notes",
            files_df(spark, {"a.csv": content}),
            "id int, note string",
        )
    assert warehouse.table("notes").parts() == []

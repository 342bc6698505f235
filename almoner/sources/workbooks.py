"""Read Excel workbooks (``.xlsx``) as rows of strings.

A single task streams a workbook's sheets and only splits them into blocks of rows. The blocks are
repartitioned and parsed across the cluster, so a large report neither creates a straggler task nor
exhausts its memory. Most cells hold only a shared string index. If the shared string table is small,
each block embeds the strings it references; a large one is loaded as a DataFrame and joined to the
blocks. When few of a sheet's columns are selected, the rest are pruned as the blocks are built.
"""

import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from itertools import batched, chain
from xml.etree import ElementTree
from xml.parsers import expat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.lookups import collection_literal
from almoner.functions.text import has_text
from almoner.operators.partitions import expand_rows, rebalance, spread
from almoner.session import store_with_metrics
from almoner.sources.cells import expand_files, open_file
from almoner.sources.plain_rows import ColumnSelection
from almoner.sources.tables import Files, read_folder

# Maps each sheet name (None for the first sheet) to the 1-based positions of the columns to read.
Sheets = Mapping[str | None, Sequence[int]]
_ColumnsBySheet = Mapping[str | None, ColumnSelection]

MISSING_SHEET_ERROR = "absent sheet"
BLOCK_ROWS = 128
MAX_IN_MEMORY_STRING_BYTES = 16 << 20

_CHUNK_CHARACTERS = 1 << 20
# Delimits the rows of a block; NUL cannot appear in XML.
_SEPARATOR = "\0"
_ROOT_TAG = re.compile(r"<!--.*?-->|<([\w:]+)[^>]*>", re.DOTALL)
_ROW_BOUNDARY = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:]]>|\Z)|(?:\w+:)?row(?=[\s/>])([^>]*)>|(/)(?:\w+:)?sheetData)",
    re.DOTALL,
)
# Fast path: finds the same boundaries several times faster when the text has none of ``_COMPLEX_XML_MARKERS``.
_SIMPLE_ROW_BOUNDARY = re.compile(r"<(?:row(?=[\s/>])([^>]*)>|(/)sheetData)")
_COMPLEX_XML_MARKERS = ("<!", ":row", ":sheetData")
_ROW_NUMBER = re.compile(r"""\sr\s*=\s*["'](\d+)""")
_CELL_VALUE_DIGITS = re.compile(r"v>(\d+)<")
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    expat.ExpatError,
    SyntaxError,
    LookupError,
    ValueError,
    RuntimeError,
    EOFError,
)

_BLOCK_KEY = ["file_path", "block_no"]
# ``strings`` is a JSON object: as text it counts towards the batch size, however many narrow blocks a batch holds.
_BLOCK_SCHEMA = (
    "file_path string, block_no int, sheet_name string, error string, "
    "row_numbers array<int>, xml string, strings string"
)
_SHARED_STRING_SCHEMA = "file_path string, number string, text string, block_no int"
_ROW_SCHEMA = "file_path string, sheet_name string, sheet_row int, cells array<string>, error string"


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based position, e.g. ``AH`` to 34."""
    return sum(
        (ord(letter) - ord("A") + 1) * 26**place
        for place, letter in enumerate(reversed(letters.upper()))
    )


def column_letters(number: int) -> str:
    """Convert a 1-based column position to uppercase letters."""
    return (
        column_letters((number - 1) // 26) + chr(ord("A") + (number - 1) % 26)
        if number
        else ""
    )


def column_numbers(selection: str) -> list[int]:
    """Expand a column selection such as ``G,L,AM:DR`` into 1-based positions."""
    spans = (span.strip().split(":") for span in selection.split(","))
    return [
        number
        for span in spans
        for number in range(column_number(span[0]), column_number(span[-1]) + 1)
    ]


def _concat_text_runs(element: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _iter_numbered_rows(chunks: Iterable[str]) -> Iterator[tuple[re.Match, int, str]]:
    """Yield the sheet's root tag with each row's number and XML. Only the last row is buffered between chunks."""
    root, row_number, text = None, 0, ""
    for chunk in chunks:
        text, row_start = text + chunk, None
        pattern = (
            _ROW_BOUNDARY
            if any(marker in text for marker in _COMPLEX_XML_MARKERS)
            else _SIMPLE_ROW_BOUNDARY
        )
        for boundary in pattern.finditer(text):
            attributes, is_end = boundary.groups()
            if attributes is None and not is_end:
                continue
            root = root or next(tag for tag in _ROOT_TAG.finditer(text) if tag[1])
            if row_start:
                number_match = _ROW_NUMBER.search(row_start[1])
                row_number = int(number_match[1]) if number_match else row_number + 1
                yield root, row_number, text[row_start.start() : boundary.start()]
            if is_end:
                return
            row_start = boundary
        text = text[row_start.start() :] if row_start else text


class _Workbook:
    """Streaming reader for the parts of an open workbook."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        self.sheets = {}
        self._string_tables = []
        part_paths = {}
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part_paths[rel.attrib["Id"]] = posixpath.normpath(
                posixpath.join("xl", rel.attrib["Target"])
            ).lstrip("/")
            if rel.attrib["Type"].endswith("/sharedStrings"):
                self._string_tables.append(
                    archive.getinfo(part_paths[rel.attrib["Id"]])
                )
        for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        ):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets = (
                dict.fromkeys(
                    (None, attributes.get("name")), part_paths.get(attributes["id"])
                )
                | self.sheets
            )
        self.string_bytes = sum(table.file_size for table in self._string_tables)

    def _chunks(self, sheet: str | None) -> Iterator[str]:
        with self._archive.open(self.sheets[sheet]) as part:
            encoding = (
                "utf-16"
                if part.peek(2).startswith((b"\xff\xfe", b"\xfe\xff"))
                else "utf-8-sig"
            )
            yield from iter(
                partial(
                    io.TextIOWrapper(part, encoding, newline="").read, _CHUNK_CHARACTERS
                ),
                "",
            )

    def check(self, sheet: str | None) -> None:
        """Raise unless the whole sheet is well-formed XML, so that a corrupt sheet never yields partial data."""
        parser = expat.ParserCreate(namespace_separator=" ")
        for chunk in self._chunks(sheet):
            parser.Parse(chunk)
        parser.Parse("", True)

    def strings(self) -> Iterator[tuple[str, str]]:
        """Yield ``(index, text)`` for each shared string, with the index as a string to match how cells store it."""
        index = 0
        for table in self._string_tables:
            events = ElementTree.iterparse(self._archive.open(table), ("start", "end"))
            _, root = next(events)
            for event, element in events:
                if event == "end" and element.tag.rpartition("}")[2] == "si":
                    yield str(index), _concat_text_runs(element)
                    index += 1
                    root.clear()

    def blocks(
        self, sheets: Collection[str | None], wanted: _ColumnsBySheet | None = None
    ) -> Iterator[dict]:
        """Yield row blocks wrapped in the root tag, with shared string indices in ``needs``, or a sheet's ``error``."""
        for sheet in sheets:
            if sheet not in self.sheets:
                yield {"sheet_name": sheet, "error": MISSING_SHEET_ERROR, "needs": ()}
                continue
            try:
                self.check(sheet)
            except _WORKBOOK_READ_ERRORS as error:
                yield {
                    "sheet_name": sheet,
                    "error": f"unreadable sheet: {error}",
                    "needs": (),
                }
                continue
            for block in batched(_iter_numbered_rows(self._chunks(sheet)), BLOCK_ROWS):
                (root, *_), row_numbers, rows = zip(*block)
                rows = wanted[sheet].narrow(rows) if wanted else rows
                xml = _SEPARATOR.join((root[0], *rows, f"</{root[1]}>"))
                string_indices = set(_CELL_VALUE_DIGITS.findall(xml))
                yield {
                    "sheet_name": sheet,
                    "row_numbers": row_numbers,
                    "xml": xml,
                    "needs": string_indices,
                }


@contextmanager
def _open_workbook(file: dict) -> Iterator[_Workbook]:
    with open_file(file) as content:
        yield _Workbook(zipfile.ZipFile(content))


def _split_into_blocks(
    file: dict, sheets: Sheets, held_bytes: int, wanted: _ColumnsBySheet | None = None
) -> Iterator[dict]:
    """Yield a workbook's numbered blocks, embedding their shared strings if the string table fits in ``held_bytes``."""
    base_row = {"file_path": file["file_path"]}
    try:
        with _open_workbook(file) as workbook:
            shared_strings = {
                index: text
                for index, text in workbook.strings()
                if workbook.string_bytes <= held_bytes
            }
            for block_no, block in enumerate(workbook.blocks(sheets, wanted)):
                block_strings = {
                    index: shared_strings[index]
                    for index in block.pop("needs")
                    if index in shared_strings
                }
                yield base_row | block | {
                    "block_no": block_no,
                    "strings": json.dumps(block_strings, ensure_ascii=False),
                }
    except _WORKBOOK_READ_ERRORS as error:
        yield base_row | {"error": f"unreadable workbook: {error}"}


def _list_shared_strings(
    file: dict, sheets: Sheets, held_bytes: int, wanted: _ColumnsBySheet | None = None
) -> Iterator[dict]:
    """If the shared strings exceed ``held_bytes``, yield each one's ``text`` and each ``block_no`` referencing it."""
    base_row = {"file_path": file["file_path"]}
    # Safe to suppress: ``_split_into_blocks`` hits the same errors and reports them.
    with suppress(*_WORKBOOK_READ_ERRORS), _open_workbook(file) as workbook:
        if workbook.string_bytes > held_bytes:
            yield from (
                base_row | {"number": index, "text": text}
                for index, text in workbook.strings()
            )
            for block_no, block in enumerate(workbook.blocks(sheets, wanted)):
                yield from (
                    base_row | {"number": index, "block_no": block_no}
                    for index in block["needs"]
                )


def _read_blocks_with_strings(
    workbooks_df: DataFrame, sheets: Sheets, held_bytes: int, wanted: _ColumnsBySheet
) -> DataFrame:
    """Return blocks with their shared strings. References are deduplicated per block to avoid join key skew."""
    options = {"sheets": sheets, "held_bytes": held_bytes, "wanted": wanted}
    split_workbook = partial(_split_into_blocks, **options)
    blocks_df = expand_files(
        spread(workbooks_df, "file_path"),
        split_workbook,
        StructType.fromDDL(_BLOCK_SCHEMA),
    )
    strings_df = expand_files(
        workbooks_df,
        partial(_list_shared_strings, **options),
        StructType.fromDDL(_SHARED_STRING_SCHEMA),
    )
    strings_df, metrics = store_with_metrics(
        strings_df, "shared-strings", needs=F.count("block_no")
    )
    if not metrics["needs"]:
        return blocks_df
    texts_df = strings_df.dropna(subset="text").drop("block_no")
    refs_df = strings_df.dropna(subset="block_no").drop("text")
    strings_json = F.to_json(
        F.map_from_entries(F.collect_set(F.struct("number", "text")))
    ).alias("joined")
    block_strings_df = (
        refs_df.join(texts_df.hint("merge"), ["file_path", "number"])
        .groupBy(*_BLOCK_KEY)
        .agg(strings_json)
    )
    joined_df = blocks_df.join(block_strings_df.hint("merge"), _BLOCK_KEY, "left")
    return joined_df.withColumn("strings", F.coalesce("joined", "strings")).drop(
        "joined"
    )


def read_sheets(
    spark: SparkSession,
    files: Files,
    sheets: Sheets,
    header_rows: int = 0,
    max_string_bytes: int = MAX_IN_MEMORY_STRING_BYTES,
) -> DataFrame:
    """Read the given sheets as rows of ``file_path``, ``sheet_name``, ``sheet_row`` and the selected ``cells``.

    Sheet names must match exactly. All cells are strings, numbers keep their stored digits, and missing
    cells are null. An invalid workbook, or a missing or corrupt sheet, produces a single row with an
    ``error``. ``max_string_bytes`` affects only how shared strings are looked up, never the result.
    """
    selections = {
        sheet: ColumnSelection(list(map(column_letters, columns)))
        for sheet, columns in sheets.items()
    }
    column_number_cache = {}

    def parse_row(
        row: ElementTree.Element, shared_strings: dict[str, str], columns: Sequence[int]
    ) -> list[str | None]:
        namespace = row.tag.removesuffix("row")
        values, column = {}, 0
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            cell_type = cell.get("t")
            if letters not in column_number_cache:
                column_number_cache[letters] = column_number(letters)
            column = column_number_cache[letters] or column + 1
            if cell_type == "inlineStr":
                values[column] = "".join(map(_concat_text_runs, cell))
            else:
                raw_value = cell.findtext(f"{namespace}v")
                values[column] = (
                    shared_strings.get(raw_value) if cell_type == "s" else raw_value
                )
        return [values.get(column) for column in columns]

    def parse_block(block: dict) -> Iterator[dict]:
        base_row = {name: block[name] for name in ("file_path", "sheet_name", "error")}
        if block["error"] is not None:
            yield base_row
            return
        shared_strings = json.loads(block["strings"])
        sheet = block["sheet_name"]
        start_tag, *rows, end_tag = block["xml"].split(_SEPARATOR)
        plain_rows = list(selections[sheet].read(rows, shared_strings))
        remaining_rows = ElementTree.fromstring(
            "".join((start_tag, *rows[len(plain_rows) :], end_tag))
        ).findall("{*}row")
        parsed_rows = (
            parse_row(row, shared_strings, sheets[sheet]) for row in remaining_rows
        )
        for row_number, cells in zip(
            block["row_numbers"], chain(plain_rows, parsed_rows)
        ):
            if row_number > header_rows:
                yield base_row | {"sheet_row": row_number, "cells": cells}

    is_dataframe = isinstance(files, DataFrame)
    workbooks_df = (
        files.select("file_path", "file_bytes")
        if is_dataframe
        else read_folder(spark, files, "*.xlsx")[["file_path"]]
    )
    blocks_df = _read_blocks_with_strings(
        workbooks_df, sheets, max_string_bytes, selections
    )
    return expand_rows(
        rebalance(blocks_df, *_BLOCK_KEY), parse_block, StructType.fromDDL(_ROW_SCHEMA)
    )


def read_workbooks(
    spark: SparkSession,
    files: Files,
    columns: Sequence[int],
    header_rows: int = 1,
    sheet: str | None = None,
) -> DataFrame:
    """Read one sheet per workbook (the first by default) with ``read_sheets``, skipping header rows."""
    return read_sheets(spark, files, {sheet: columns}, header_rows).drop("sheet_name")


def explode_non_blank_cells(
    rows_df: DataFrame, sheets: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Explode the output of ``read_sheets`` into one row per non-blank cell, with ``sheet_column`` and ``value``."""
    letters_by_sheet = {
        name: list(map(column_letters, columns)) for name, columns in sheets.items()
    }
    cell_map = F.map_from_arrays(
        collection_literal(letters_by_sheet, "map<string,array<string>>")[
            F.col("sheet_name")
        ],
        "cells",
    )
    cells_df = rows_df.select(
        "file_path",
        "sheet_name",
        "sheet_row",
        F.explode(cell_map).alias("sheet_column", "value"),
    )
    return cells_df.filter(has_text(F.col("value")))

"""Regex fast path for typical worksheet rows, which is much cheaper than an XML parser.

A row is plain if it contains only cells that have a column reference and hold a shared string index, simple
text or no value. All other rows fall back to the XML parser. The sheet must already be validated as well-formed.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from xml.sax.saxutils import unescape

_STYLE = r'(?: s="[0-9]++")?+'
_FORMULA = r'(?:<f(?: \w++="[^"]*+")*+ ?(?:/>|>[^<]*+</f>))?+'
_BEFORE_INLINE_TEXT = rf' t="inlineStr"{_STYLE}><is><t(?: xml:space="preserve")?+>'
_BEFORE_VALUE = rf'(?: t="(?:n|b|d|e|str)"{_STYLE})?+>{_FORMULA}<v>'
# Exclude carriage returns and character references, which an XML parser would normalize.
_CELL_TEXT = r"[^<&\r]*+(?:&(?:amp|lt|gt|quot|apos);[^<&\r]*+)*+"

_SHARED_STRING_CELL = rf' t="s"{_STYLE}><v>([0-9]++)</v></c>'
_LITERAL_CELL = (
    rf"(?:{_BEFORE_INLINE_TEXT}|{_BEFORE_VALUE})({_CELL_TEXT})(?:</t></is>|</v>)</c>"
)
_EMPTY_CELL = r'(?: t="n")?+ ?/>'
_QUOTE_ENTITIES = {"&quot;": '"', "&apos;": "'"}


def _cell_pattern(letters: str) -> str:
    return rf'<c r="({letters})[0-9]++"{_STYLE}(?:{_SHARED_STRING_CELL}|{_LITERAL_CELL}|{_EMPTY_CELL})'


_CELL = re.compile(_cell_pattern("[A-Z]++"))
_ROW = re.compile(rf"<row[^>]*(?:/>|>\s*(?:{_CELL.pattern})*\s*</row>)\s*")
_ROW_CONTENT = re.compile(r"<row[^>]*(?:/>|>(.*)</row>)\s*", re.DOTALL)


class ColumnSelection:
    """The columns to read from a sheet, identified by uppercase column letters."""

    def __init__(self, letters: Sequence[str]):
        self._letters = letters
        unselected_column = rf"(?!(?:{'|'.join(letters)})[0-9])[A-Z]++"
        self._other_cells = re.compile(
            rf"(?:{_cell_pattern(unselected_column)})+(?=<c |\s*</row>)"
        )

    def narrow(self, rows: Sequence[str]) -> Sequence[str]:
        """Prune the cells of unselected columns, provided they are the majority and all rows are plain."""
        if sum(row.count("<c r=") for row in rows) <= 2 * len(self._letters) * len(
            rows
        ):
            return rows
        pruned_rows = []
        for row in rows:
            pruned_rows.append(self._other_cells.sub("", row))
            if not _ROW.fullmatch(pruned_rows[-1]):
                return rows
        return pruned_rows

    def read(
        self, rows: Iterable[str], shared_strings: Mapping[str, str]
    ) -> Iterator[list[str | None]]:
        """Yield the selected cell values of each row, stopping at the first row that is not plain."""
        for row in rows:
            if not (row_match := _ROW_CONTENT.fullmatch(row)):
                return
            parts = _CELL.split(row_match[1] or "")
            unmatched, letters, string_indices, literals = (
                parts[start::4] for start in range(4)
            )
            if "".join(unmatched).strip():
                return
            if "&" in row:
                literals = [
                    text and unescape(text, _QUOTE_ENTITIES) for text in literals
                ]
            # Cells without a shared string index fall back to their literal value.
            values = dict(
                zip(letters, map(shared_strings.get, string_indices, literals))
            )
            yield list(map(values.get, self._letters))

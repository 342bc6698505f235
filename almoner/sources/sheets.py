"""Read manually maintained layouts and priorities from the ``config_sheets`` table or a workbook."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from almoner.functions.text import blank_to_null
from almoner.operators.bounded import collect_bounded
from almoner.operators.rows import union_all
from almoner.session import materialize
from almoner.sources.workbooks import MISSING_SHEET_ERROR, read_sheets

# Each line becomes a column expression, so sheet length is bounded by the practical width of a table.
MAX_LINES = 10_000

_FORM_SOURCE_COLUMNS = ("columns990", "columns990ez", "columns990pf")
# Column names for each workbook sheet, in order from column A.
WORKBOOK_COLUMNS = {
    "api_filings": ("field_name", *_FORM_SOURCE_COLUMNS),
    "xml_extra": ("field_name", *_FORM_SOURCE_COLUMNS),
    "risk_answers": ("field_name", "priority"),
}


class MissingSheetError(LookupError):
    """A required sheet is missing from the configuration."""


def read_sheet(config: DataFrame, sheet: str, required: bool = True) -> list[Row]:
    """Collect the lines of one config sheet, sorted by line number and field name."""
    lines = collect_bounded(
        config.filter(F.col("sheet") == sheet), MAX_LINES, f"lines in sheet {sheet!r}"
    )
    if required and not lines:
        raise MissingSheetError(f"the configuration has no sheet {sheet!r}")
    return sorted(lines, key=lambda line: (line.line_no, line.field_name))


def read_config_workbook(
    spark: SparkSession, path: str, tab_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a workbook of headerless sheets into the ``config_sheets`` schema, using row numbers as ``line_no``.

    ``tab_overrides`` maps sheet names to tab names where they differ. Rows without a field name are
    dropped and a missing tab produces no rows, but a corrupt workbook raises ``ValueError``.
    """
    tab_by_sheet = {
        sheet: (tab_overrides or {}).get(sheet, sheet) for sheet in WORKBOOK_COLUMNS
    }
    rows_df = materialize(
        read_sheets(
            spark,
            path,
            dict.fromkeys(
                tab_by_sheet.values(), range(1, len(_FORM_SOURCE_COLUMNS) + 2)
            ),
        )
    )
    if error_row := rows_df.filter(F.col("error") != MISSING_SHEET_ERROR).first():
        raise ValueError(
            f"the configuration in {path} cannot be used: {error_row.error}"
        )

    def select_lines(sheet: str) -> DataFrame:
        cell_cols = (
            blank_to_null(F.col("cells")[i]).alias(name)
            for i, name in enumerate(WORKBOOK_COLUMNS[sheet])
        )
        sheet_df = rows_df.filter(F.col("sheet_name") == tab_by_sheet[sheet])
        return sheet_df.select(
            F.lit(sheet).alias("sheet"), F.col("sheet_row").alias("line_no"), *cell_cols
        )

    return union_all(map(select_lines, WORKBOOK_COLUMNS)).dropna(subset="field_name")

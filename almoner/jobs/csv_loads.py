"""Load a typed table from CSV files, such as the audit copies that other jobs export."""

import logging
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.lookups import quoted_col
from almoner.session import store_with_metrics
from almoner.sinks.warehouse import Warehouse
from almoner.sources.delimited import read_text_by_header, cast_field
from almoner.sources.tables import Files

_NULL_VALUES = ("",)

log = logging.getLogger(__name__)


class CsvCounts(NamedTuple):
    """The number of records read from the files and the number loaded into the table."""

    read: int
    loaded: int


def load_csv(
    warehouse: Warehouse,
    table_name: str,
    files: Files,
    schema: str,
    label: str = "restored",
) -> CsvCounts:
    """Atomically append a CSV file or directory to a table, matching columns by header. Idempotent per ``label``.

    Quoted fields may span lines. Only empty fields are read as null; any other text, including ``NA``,
    is preserved. Records with a value that cannot be cast are attached as ``quarantine`` instead of
    being loaded. The load fails if a file's header is missing a column or the file ends inside quotes.
    """
    target = warehouse.table(table_name)
    target_schema = StructType.fromDDL(schema)
    if target.has(label):
        log.info("%s already has the load %r", table_name, label)
        return CsvCounts(0, 0)
    raw_df = read_text_by_header(
        warehouse.spark, files, target_schema.names, multi_line=True, require_all=True
    )
    typed_cols = {
        field.name: cast_field(quoted_col(field.name), field.dataType, _NULL_VALUES)
        for field in target_schema
    }
    first_invalid_col = F.coalesce(
        *(
            F.when((quoted_col(name) != "") & value.isNull(), name)
            for name, value in typed_cols.items()
        )
    )
    staged_df, counts = store_with_metrics(
        raw_df.select(
            F.struct(*(value.alias(name) for name, value in typed_cols.items())).alias(
                "row"
            ),
            F.when(
                first_invalid_col.isNotNull(),
                F.struct("*", first_invalid_col.alias("mistyped_column")),
            ).alias("refused"),
        ),
        "csv-records",
        read=F.count("*"),
        loaded=F.count_if(F.col("refused").isNull()),
    )
    quarantine_df = staged_df.filter("refused IS NOT NULL").select("refused.*")
    target.put(
        target.conform(staged_df.filter("refused IS NULL").select("row.*")),
        label,
        {"quarantine": quarantine_df},
    )
    log.info("loaded %(loaded)d of the %(read)d records that were read", counts)
    return CsvCounts(**counts)

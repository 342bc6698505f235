"""Read CSV files that have a header row and escape quotes by doubling them inside quoted fields.

By default each line is one record, so an unbalanced quote corrupts only its own line. With ``multi_line``,
quoted fields may contain line breaks. Files in a folder are read in splits without shuffling any lines; a
file stored in a binary column is split by a single task, and its records are then repartitioned.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from almoner.functions.arrays import evaluate_once
from almoner.functions.lookups import collection_literal, quoted_col
from almoner.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_decimal,
    parse_integer,
)
from almoner.operators.bounded import collect_bounded
from almoner.operators.partitions import rebalance
from almoner.operators.rows import stack_tables
from almoner.sources.records import split_into_records, split_files, with_header
from almoner.sources.tables import Files

NULL_VALUES = ("", "NA")
# Without a schema, every header name becomes a column, and tables wider than this are impractical.
MAX_INFERRED_COLUMNS = 10_000

_FIELD_AND_COMMA = r'((?:"[^"]*+")*+[^,]*+),'


def _decode(content: Column, encoding: str) -> Column:
    if encoding.upper() == "UTF-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content.cast("binary"), encoding)


def _split_fields(line: Column) -> Column:
    """Split a line into any number of fields. A field that is not fully enclosed in quotes is kept verbatim."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(is_quoted, unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1),
        unquote,
    )


def _parse_header(header: Column) -> Column:
    return _split_fields(F.lower(F.regexp_replace(header, r"^\uFEFF|\r\z", "")))


def _with_header_names(
    spark: SparkSession, files: Files, encoding: str, multi_line: bool
) -> DataFrame:
    """Return the files or their splits with a ``names`` column holding each file's lowercase header names."""
    if isinstance(files, DataFrame) and not multi_line:
        header = F.substring_index(_decode(F.col("file_bytes"), encoding), "\n", 1)
        return files.select(
            "file_path", "file_bytes", _parse_header(header).alias("names")
        )
    splits_df = with_header(split_files(spark, files, multi_line), multi_line)
    return splits_df.withColumn(
        "names", _parse_header(_decode(F.col("header"), encoding))
    ).drop("header")


def _read_csv_records(
    spark: SparkSession,
    files: Files,
    encoding: str,
    multi_line: bool,
    resolve_indices: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``file_path`` and ``fields`` for each non-empty record after the header. Only LF or CRLF ends a record.

    ``resolve_indices`` maps a file's header names to field indices, which are added to its records as ``places``.
    """
    is_dataframe = isinstance(files, DataFrame)
    use_native_split = is_dataframe and not multi_line
    if resolve_indices:
        splits_df = _with_header_names(spark, files, encoding, multi_line)
        splits_df = splits_df.withColumn(
            "places", resolve_indices(F.col("names"))
        ).drop("names")
    else:
        splits_df = (
            files.select("file_path", "file_bytes")
            if use_native_split
            else split_files(spark, files, multi_line)
        )
    if use_native_split:
        numbered_lines = F.posexplode(
            F.split(_decode(F.col("file_bytes"), encoding), "\n")
        ).alias("line_no", "record")
        records_df = (
            splits_df.select(*splits_df.drop("file_bytes").columns, numbered_lines)
            .filter("line_no > 0")
            .drop("line_no")
        )
    else:
        records_df = split_into_records(splits_df, multi_line).withColumn(
            "record", _decode(F.col("record"), encoding)
        )
    non_empty_df = records_df.filter(~F.col("record").isin("", "\r"))
    # Wrapping the split in explode prevents Spark from re-evaluating it for every column.
    fields = F.explode(F.array(_split_fields(F.regexp_replace("record", r"\r\z", ""))))
    return (
        (rebalance(non_empty_df) if is_dataframe else non_empty_df)
        .withColumn("fields", fields)
        .drop("record")
    )


def cast_field(text: Column, data_type: DataType, missing: Sequence[str]) -> Column:
    """Cast a field to ``data_type``, returning null if it is one of the ``missing`` values or cannot be cast."""
    value = F.when(~text.isin(*missing), text)
    return (
        parse_decimal(value, data_type)
        if isinstance(data_type, FractionalType)
        else value.try_cast(data_type)
    )


def infer_schema(
    raw_df: DataFrame, columns: Sequence[str], missing: Sequence[str] = NULL_VALUES
) -> StructType:
    """Infer each string column's type from all its values: long, double, or string if any value is non-numeric."""

    def widest_type_rank(name: str) -> Column:
        value = quoted_col(name)
        is_integer = value.rlike(INTEGER_PATTERN) & parse_integer(value).isNotNull()
        return F.max(
            F.when(value.isNull() | value.isin(*missing), None)
            .when(is_integer, 0)
            .when(value.rlike(DECIMAL_PATTERN), 1)
            .otherwise(2)
        )

    types_by_rank = {
        0: LongType(),
        1: DoubleType(),
        2: StringType(),
        None: StringType(),
    }
    ranks = raw_df.agg(*map(widest_type_rank, columns)).first() if columns else ()
    return StructType(
        [StructField(name, types_by_rank[rank]) for name, rank in zip(columns, ranks)]
    )


def read_by_position(
    spark: SparkSession,
    files: Files,
    schema: str,
    encoding: str = "UTF-8",
    missing: Sequence[str] = ("",),
    multi_line: bool = False,
) -> DataFrame:
    """Return ``file_path`` and each record's fields, mapped to ``schema`` by position. The header is ignored.

    Extra fields are dropped. Missing fields and values that cannot be cast become null.
    """
    indexed_fields = enumerate(StructType.fromDDL(schema))
    columns = (
        cast_field(F.get("fields", index), field.dataType, missing).alias(field.name)
        for index, field in indexed_fields
    )
    return _read_csv_records(spark, files, encoding, multi_line).select(
        "file_path", *columns
    )


def _union_header_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, starting with those in the widest header."""
    positions_df = headers_df.select(
        -F.array_size("names"), F.posexplode("names")
    ).toDF("narrowness", "place", "name")
    first_positions_df = (
        positions_df.filter("name != ''")
        .groupBy("name")
        .agg(F.min(F.struct("narrowness", "place")).alias("first"))
    )
    rows = collect_bounded(
        first_positions_df,
        MAX_INFERRED_COLUMNS,
        "column names; give a schema to choose among them",
    )
    return [row.name for row in sorted(rows, key=lambda row: (row.first, row.name))]


def read_text_by_header(
    spark: SparkSession,
    files: Files,
    column_names: Sequence[str],
    encoding: str = "UTF-8",
    multi_line: bool = False,
    require_all: bool = False,
) -> DataFrame:
    """Return ``file_path`` and the named columns as raw strings, resolved against each file's own header.

    Matching is case-insensitive. A column missing from a header is null or, with ``require_all``, fails the job.
    """

    def find_index(header: Column, name: Column) -> Column:
        index = F.array_position(header, name).cast("int") - 1
        missing_column_error = F.raise_error(
            F.format_string(
                "the header of %s lacks the column %s", F.col("file_path"), name
            )
        )
        return (
            F.when(index < 0, missing_column_error).otherwise(index)
            if require_all
            else index
        )

    def resolve_indices(header: Column) -> Column:
        requested_names = collection_literal(
            [name.lower() for name in column_names], "array<string>"
        )
        return evaluate_once(
            header,
            lambda header_names: F.transform(
                requested_names, lambda name: find_index(header_names, name)
            ),
        )

    fields = (
        F.get("fields", F.col("places")[index]).alias(name)
        for index, name in enumerate(column_names)
    )
    return _read_csv_records(
        spark, files, encoding, multi_line, resolve_indices
    ).select("file_path", *fields)


def read_by_header(
    spark: SparkSession,
    files: Files,
    schema: str | None = None,
    encoding: str = "UTF-8",
    missing: Sequence[str] = NULL_VALUES,
    multi_line: bool = False,
) -> DataFrame:
    """Return ``file_path`` and each record's fields, named by the lowercased header of its own file.

    Files may order their columns differently or omit some. Without a schema, all columns are read
    and their types are inferred with ``infer_schema``, which costs an extra pass.
    """
    struct_type = StructType.fromDDL(schema) if schema else None
    column_names = (
        struct_type.names
        if struct_type
        else _union_header_names(_with_header_names(spark, files, encoding, multi_line))
    )
    raw_df = read_text_by_header(spark, files, column_names, encoding, multi_line)
    struct_type = struct_type or infer_schema(raw_df, column_names, missing)
    return raw_df.select(
        "file_path",
        *(
            cast_field(quoted_col(f.name), f.dataType, missing).alias(f.name)
            for f in struct_type
        ),
    )


def read_train_test(
    spark: SparkSession,
    train_files: Files,
    test_files: Files | None = None,
    schema: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Union the train and test files, adding an ``origin`` column. Test files are read with the train schema."""
    dfs_by_origin = {
        "train": read_by_header(spark, train_files, schema, multi_line=multi_line).drop(
            "file_path"
        )
    }
    if test_files is not None:
        train_schema = dfs_by_origin["train"].schema.toDDL()
        dfs_by_origin["test"] = read_by_header(
            spark, test_files, train_schema, multi_line=multi_line
        ).drop("file_path")
    return stack_tables(dfs_by_origin)

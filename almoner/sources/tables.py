"""Readers and path helpers for input tables and raw files."""

import io
import os
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators.columns import nan_to_null

# Input files: a directory or glob, or a DataFrame of ``file_path`` and ``file_bytes``.
Files = str | DataFrame

_TINY_FILE_BYTES = 128


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, converting NaN to null."""
    return nan_to_null(spark.read.parquet(table_path(data_dir, name)))


def read_inbox(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the rows of the ``inbox_files`` table whose path is under ``folder``."""
    return read_table(spark, data_dir, "inbox_files").filter(
        F.col("file_path").startswith(f"{folder}/")
    )


def read_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Load files recursively as ``file_path``, ``landed_at`` and ``file_bytes``; content is read only if selected."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files_df.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("content").alias("file_bytes"),
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path with the scheme Spark would use, so that executors do not mistake it for a local path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path that a task uses to access a location from ``qualify_path``."""
    if ":/" not in location:
        return LocalFileSystem(), os.path.abspath(location)
    return FileSystem.from_uri(quote(location.replace("s3a://", "s3://"), safe=":/@"))


def open_seekable(location: str) -> BinaryIO:
    """Open a file for random access, as ``zipfile`` requires."""
    file_system, path = resolve_file_system(location)
    file = file_system.open_input_file(path)
    if file.size() > _TINY_FILE_BYTES:
        return file
    # zipfile seeks before the start of very small archives, which only Python's own file objects tolerate.
    with file:
        return io.BytesIO(file.read())

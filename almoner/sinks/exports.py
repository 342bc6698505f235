"""Versioned CSV exports for downstream consumers."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Preserves quotes, backslashes, line breaks and leading/trailing whitespace across a write/read round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class VersionedExport:
    """A CSV export that keeps only the latest complete version at ``path`` and archives older ones in ``history``.

    A write is committed by a single rename within ``history``, then moved to ``path``. If the job fails
    between these steps, ``read`` returns the committed data, and ``publish`` or the next write completes the move.
    """

    spark: SparkSession
    path: str
    history: str

    @property
    def _committed(self) -> str:
        return f"{self.history}/committed"

    def _locate(self, directory: str) -> tuple:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(directory)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _exists(self, directory: str) -> bool:
        file_system, path = self._locate(directory)
        return file_system.exists(path)

    def _move(self, source: str, target: str) -> None:
        (file_system, source_path), (_, target_path) = self._locate(
            source
        ), self._locate(target)
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"the export in {source} could not be moved to {target}")

    def read(self) -> DataFrame:
        """Read the latest committed version, with columns as strings."""
        directory = self._committed if self._exists(self._committed) else self.path
        return self.spark.read.options(**CSV_OPTIONS).csv(directory)

    def publish(self) -> None:
        """Move the committed version, if any, to ``path``. This operation is idempotent."""
        if not self._exists(self._committed):
            return
        if self._exists(self.path):
            self._move(self.path, f"{self.history}/superseded-{uuid.uuid4().hex[:12]}")
        self._move(self._committed, self.path)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write UTF-8 CSV with a header, replacing the previous export only after the write completes."""
        self.publish()
        staging_dir = f"{self.history}/draft-{uuid.uuid4().hex[:12]}"
        df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(staging_dir)
        self._move(staging_dir, self._committed)
        self.publish()

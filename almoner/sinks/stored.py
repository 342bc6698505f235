"""File-based tables with atomic, idempotent writes.

Every write goes to a new directory, a *part*, and is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is renamed or deleted, so the guarantees also hold on object stores, readers are
isolated from writers, and a job can overwrite the table it is reading. A single writer is assumed.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almoner.operators.bounded import create_local_df
from almoner.session import map_concurrently

SNAPSHOT = "snapshot"
# Entries whose names start with an underscore are ignored when a part is read.
_ATTACHED, _NOTE = "_attached", "_note.json"
_LABEL_PATTERN = r"[\w.-]+"
# The label of a compacted part encodes the first part number it covers and its compaction tier.
_COMPACTED_LABEL_PATTERN = re.compile(r"fold\.(?P<first>\d+)\.(?P<tier>\d+)")


class TablePart(NamedTuple):
    """The output directory of a single write."""

    number: int
    label: str
    path: str

    @property
    def first(self) -> int:
        """The sequence number of the earliest write that this part covers."""
        compacted_match = _COMPACTED_LABEL_PATTERN.fullmatch(self.label)
        return (
            0
            if self.label == SNAPSHOT
            else int(compacted_match["first"]) if compacted_match else self.number
        )

    @property
    def tier(self) -> int:
        """The number of times this part's rows have been compacted."""
        compacted_match = _COMPACTED_LABEL_PATTERN.fullmatch(self.label)
        return int(compacted_match["tier"]) if compacted_match else 0


def align_to_schema(rows: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Reorder and cast columns to match a table's schema, raising an error if the column names differ."""
    if sorted(rows.columns) != sorted(schema.names):
        raise ValueError(
            f"{table_name} has the columns {schema.names}, not {rows.columns}"
        )
    return rows.select(*(rows[field.name].cast(field.dataType) for field in schema))


@dataclass(frozen=True)
class StoredTable:
    """A table made of labelled parts, such as one per year or per micro-batch."""

    spark: SparkSession
    path: str

    def _listed(self, label: str = "*", required_entry: str = "") -> list[TablePart]:
        """List the parts with this label that contain ``required_entry``, newest first, using a single glob."""
        jvm = self.spark._jvm
        suffix = required_entry and f"/{required_entry}"
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/*-{label}-*{suffix}")
        statuses = pattern.getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        ).globStatus(pattern)
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch all paths as one "{first,second}" string to avoid several Py4J calls per path.
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        matches = re.findall(
            rf"/((\d+)-({_LABEL_PATTERN})-[0-9a-f]+){re.escape(suffix)}[,}}]", listing
        )
        return sorted(
            (
                TablePart(int(number), label, f"{self.path}/{name}")
                for name, number, label in matches
            ),
            reverse=True,
        )

    def _finished(self, label: str = "*") -> list[TablePart]:
        return self._listed(label, "_SUCCESS")

    def _load(self, parts: Sequence[TablePart]) -> DataFrame:
        return self.spark.read.parquet(*(part.path for part in parts))

    def parts(self) -> list[TablePart]:
        """Return the current parts: the latest for each label, unless superseded by a snapshot or compaction."""
        latest_by_label: dict[str, TablePart] = {}
        covered_from = math.inf
        for part in self._finished():
            if part.number < covered_from:
                latest_by_label.setdefault(part.label, part)
                covered_from = part.first
        return sorted(latest_by_label.values())

    def has(self, label: str) -> bool:
        """Return whether a write with this label was ever committed."""
        return any(part.label == label for part in self._finished(label))

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return self._load(parts)

    def attached(
        self, name: str, label_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        """Read the named attachment from the current parts whose label passes ``label_filter`` (all by default)."""
        selected_parts = {part for part in self.parts() if label_filter(part.label)}
        subpath = f"{_ATTACHED}/{name}"
        paths = [
            f"{part.path}/{subpath}"
            for part in self._listed("*", subpath)
            if part in selected_parts
        ]
        if not paths:
            raise FileNotFoundError(f"no {name} has been stored in {self.path}")
        return self.spark.read.parquet(*paths)

    def _note_file(self, part_dir: str) -> tuple:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{part_dir}/{_NOTE}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def note(self, part: TablePart) -> dict:
        """Read the JSON metadata stored with a part."""
        file_system, path = self._note_file(part.path)
        with closing(file_system.open(path)) as file:
            return json.loads(file.readAllBytes())

    def put(
        self,
        rows: DataFrame,
        label: str,
        attachments: Mapping[str, DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        note: Mapping | None = None,
    ) -> str:
        """Write rows under a label, replacing any previous rows with that label, and return the part directory.

        ``attachments``, such as quarantined rows, and the small metadata mapping ``note`` are written
        to the same directory, so they are committed atomically with the rows.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, dots, hyphens and underscores: {label!r}"
            )
        part_number = max((part.number for part in self._listed()), default=0) + 1
        part_dir = f"{self.path}/{part_number:08d}-{label}-{uuid.uuid4().hex[:12]}"
        if attachments:
            writers = {
                f"{part_dir}/{_ATTACHED}/{name}": attachment_df.write
                for name, attachment_df in attachments.items()
            }
            map_concurrently(
                self.spark, lambda path: writers[path].parquet(path), list(writers)
            )
        if note is not None:
            file_system, path = self._note_file(part_dir)
            with closing(file_system.create(path)) as file:
                file.write(json.dumps(note).encode())
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(part_dir, mode="append")
        return part_dir

    def limits(self) -> None:
        """Return None, since file-based tables have no column size limits."""

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not already exist."""
        if not self.parts():
            self.replace(create_local_df(self.spark, [], schema.toDDL()))

    def append(self, rows: DataFrame, label: str) -> bool:
        """Append rows unless this label is already committed, and return whether they were appended."""
        if self.has(label):
            return False
        self.put(self.conform(rows), label)
        return True

    def replace(self, rows: DataFrame) -> str:
        """Overwrite the whole table with ``rows`` and return the new part directory."""
        return self.put(rows, SNAPSHOT)

    def compact(self) -> None:
        """Compact the current parts into one. Their labels stay committed, but attachments are not carried over."""
        self.replace(self.read().hint("rebalance"))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Align rows to the table's schema by column name and cast them. For a new table, return them unchanged."""
        latest_parts = self._finished()[:1]
        return (
            align_to_schema(rows, self._load(latest_parts).schema, self.path)
            if latest_parts
            else rows
        )


@dataclass(frozen=True)
class CompactingTable:
    """An append-only stored table that uses tiered compaction to handle any number of small batches.

    Every ``fan_in`` parts of one tier are compacted into one part of the next. Both the number of parts
    read and the number of times a row is rewritten therefore grow logarithmically with the batch count.
    """

    table: StoredTable
    fan_in: int = 16

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("a fold needs at least two parts")

    def append(self, rows: DataFrame, label: str) -> bool:
        """Append rows unless this label is already committed, and return whether they were appended."""
        if self.table.has(label):
            return False
        # Compact before appending, so the one batch that a restart may replay is always a current part.
        while (
            len(candidates := self.table.parts()[-self.fan_in :]) == self.fan_in
            and len({part.tier for part in candidates}) == 1
        ):
            compacted_df = self.table.spark.read.parquet(
                *(part.path for part in candidates)
            )
            self.table.put(
                compacted_df.hint("rebalance"),
                f"fold.{candidates[0].first}.{candidates[0].tier + 1}",
            )
        return self.table.append(rows, label)

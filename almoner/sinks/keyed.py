"""A stored table with one row per key, whose upserts rewrite only the partitions containing the incoming keys."""

import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.operators.ranking import latest_per_key
from almoner.session import store_with_metrics
from almoner.sinks.stored import StoredTable, align_to_schema

_BUCKET_COLUMN = "key_bucket"
# After rebucketing, the new buckets start at this fraction of their size limit.
_INITIAL_FILL_FACTOR = 0.25


def _scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the total size of the files read by a plain scan, which Spark knows from the file listing."""
    return scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the highest-ranked row for each key, regardless of merge order or duplicates.

    Rows are partitioned by a hash of the key. A merge rewrites the affected buckets in full as one
    part of ``table``, along with metadata locating every other bucket. Merges are therefore atomic,
    and reads are plain scans. Once the affected buckets average more than ``bucket_bytes``, the
    merge repartitions the table into more buckets.
    """

    table: StoredTable
    keys: Sequence[str]
    rank: Sequence[str]
    first_buckets: int = 8
    bucket_bytes: int = 128 << 20

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets))

    def _layout(self) -> tuple[StructType, list[str | None]] | None:
        """Return the schema and the name of the part holding each bucket, or None before the first merge."""
        if not (parts := self.table.parts()):
            return None
        metadata = self.table.note(parts[-1])
        latest_part_name = parts[-1].path.rpartition("/")[2]
        return StructType.fromJson(metadata["schema"]), [
            latest_part_name if name == "." else name for name in metadata["buckets"]
        ]

    def _folders(
        self, bucket_parts: Sequence[str | None], buckets: Iterable[int]
    ) -> list[str]:
        return [
            f"{self.table.path}/{bucket_parts[bucket]}/{_BUCKET_COLUMN}={bucket}"
            for bucket in buckets
            if bucket_parts[bucket]
        ]

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self.table.spark.read.schema(schema).parquet(*paths)

    def folders(self) -> list[str]:
        """Return the directory of each non-empty bucket. Older parts containing none of these may be expired."""
        _, bucket_parts = self._layout() or (None, [])
        return self._folders(bucket_parts, range(len(bucket_parts)))

    def read(self) -> DataFrame:
        """Return the current row for each key. Later merges do not affect the returned DataFrame."""
        if (layout := self._layout()) is None:
            raise FileNotFoundError(f"nothing has been stored in {self.table.path}")
        schema, bucket_parts = layout
        return self._scan(schema, self._folders(bucket_parts, range(len(bucket_parts))))

    def merge(self, df: DataFrame) -> None:
        """Atomically upsert ``df``, inserting new keys and replacing existing rows that rank lower."""
        schema, bucket_parts = self._layout() or (
            df.schema.toNullable(),
            [None] * self.first_buckets,
        )
        deduplicated_df = latest_per_key(
            align_to_schema(df, schema, self.table.path), self.keys, self.rank
        )
        updates_df, metrics = store_with_metrics(
            deduplicated_df,
            "merge",
            touched=F.collect_set(self._bucket(len(bucket_parts))),
        )
        affected_buckets = set(metrics["touched"])
        affected_df = updates_df.union(
            self._scan(schema, self._folders(bucket_parts, affected_buckets))
        )
        if affected_buckets and _scan_size_bytes(affected_df) > self.bucket_bytes * len(
            affected_buckets
        ):
            affected_df = updates_df.union(self._scan(schema, self.folders()))
            required_buckets = math.ceil(
                _scan_size_bytes(affected_df)
                / (_INITIAL_FILL_FACTOR * self.bucket_bytes)
            )
            bucket_parts = [None] * max(required_buckets, 2 * len(bucket_parts))
            affected_buckets = set(
                affected_df.agg(F.collect_set(self._bucket(len(bucket_parts)))).first()[
                    0
                ]
            )

        # Keys are unique on each side, so no bucket is skewed and one shuffle serves both deduplication and the write.
        bucketed_df = affected_df.withColumn(
            _BUCKET_COLUMN, self._bucket(len(bucket_parts))
        ).repartition(max(len(affected_buckets), 1), _BUCKET_COLUMN)
        metadata = {
            "schema": schema.jsonValue(),
            "buckets": [
                "." if bucket in affected_buckets else part_name
                for bucket, part_name in enumerate(bucket_parts)
            ],
        }
        merged_df = latest_per_key(bucketed_df, [_BUCKET_COLUMN, *self.keys], self.rank)
        self.table.put(
            merged_df,
            f"merge-{uuid.uuid4().hex[:12]}",
            partition_by=[_BUCKET_COLUMN],
            note=metadata,
        )

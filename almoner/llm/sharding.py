"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., 2016).

Slots are divided evenly among the shards (to within one) or in proportion to their weights, and few
slots are reassigned when a shard is added or removed. Assigning a row takes one hash and one lookup,
in pure Spark SQL.
"""

import hashlib
import heapq
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal, quoted_col

# A prime large enough to keep slot counts within 1% of each other for up to 655 shards.
TABLE_SLOTS = 65_537
# Caps the size of the broadcast table, regardless of data volume.
MAX_TABLE_SLOTS = 1 << 21


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


@dataclass(frozen=True)
class ShardTable:
    """A lookup table built from ``weights`` keyed by shard id. Keep ``slots`` and ``seed`` fixed when resharding."""

    weights: Mapping[int, float]
    slots: int = TABLE_SLOTS
    seed: int = 0

    def __post_init__(self):
        if not self.weights or min(self.weights.values()) <= 0:
            raise ValueError(
                "there must be at least one shard, and weights must be positive"
            )
        if not (
            len(self.weights) <= self.slots <= MAX_TABLE_SLOTS and _is_prime(self.slots)
        ):
            raise ValueError(
                f"slots must be a prime from the number of shards to {MAX_TABLE_SLOTS}"
            )

    @classmethod
    def even(cls, num_shards: int, slots: int = TABLE_SLOTS) -> "ShardTable":
        return cls(dict.fromkeys(range(num_shards), 1.0), slots)

    def preference(self, shard: int) -> tuple[int, int]:
        """Return a shard's starting slot and probe stride. The table size is prime, so probing visits every slot."""
        digest = hashlib.sha256(f"{self.seed}:{shard}".encode()).digest()
        return (
            int.from_bytes(digest[:8]) % self.slots,
            int.from_bytes(digest[8:16]) % (self.slots - 1) + 1,
        )

    def owners(self) -> list[int]:
        """Return each slot's shard. At each step, the shard with the fewest slots per weight takes its next free slot."""
        owners: list = [None] * self.slots
        heap = sorted(
            (0.0, shard, 0, *self.preference(shard)) for shard in self.weights
        )
        for _ in range(self.slots):
            _, shard, num_assigned, slot, stride = heap[0]
            while owners[slot] is not None:
                slot = (slot + stride) % self.slots
            owners[slot] = shard
            heapq.heapreplace(
                heap,
                (
                    (num_assigned + 1) / self.weights[shard],
                    shard,
                    num_assigned + 1,
                    slot,
                    stride,
                ),
            )
        return owners

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame of ``slot`` and ``shard``."""
        owners = collection_literal(self.owners(), "array<int>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "shard")
        )

    def slot_of(self, key: Column) -> Column:
        """Hash a key to its slot. Keys are cast to string, so a number keeps its slot if the column type changes."""
        return F.pmod(
            F.xxhash64(F.lit(self.seed), key.cast("string")), F.lit(self.slots)
        ).cast("int")


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` to every row without a shuffle, replacing any existing columns with those names.

    Equal keys (and therefore duplicate rows) map to the same shard, as do all null keys. Only the key is
    read, so null, empty and very long texts need no special handling. Empty input returns an empty DataFrame.
    """
    slotted_df = df.withColumn("slot", table.slot_of(quoted_col(key))).drop("shard")
    sharded_df = slotted_df.join(F.broadcast(table.frame(df.sparkSession)), "slot")
    return sharded_df.select(*map(quoted_col, slotted_df.columns), "shard")


def write_shards(
    df: DataFrame, output_dir: str, table: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Write the rows to a new directory, partitioned by shard, and return the written data.

    A shard skewed by a hot key is split across multiple tasks and files.
    """
    sharded_df = assign_shards(df, table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def planned_moves(
    df: DataFrame, old_table: ShardTable, new_table: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Count the rows (``n_rows``) that resharding would move from each ``old_shard`` to each ``new_shard``."""
    before = assign_shards(
        df.select(quoted_col(key).alias("key")), old_table, "key"
    ).withColumnRenamed("shard", "old_shard")
    after = assign_shards(before, new_table, "key").withColumnRenamed(
        "shard", "new_shard"
    )
    return (
        after.filter("old_shard != new_shard")
        .groupBy("old_shard", "new_shard")
        .agg(F.count("*").alias("n_rows"))
    )

"""DataFrame helpers for reading text tables and for skew-resistant joins and aggregations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal, quoted_col
from almoner.operators.joins import fits_broadcast, with_join_hint, mark_bloom_matches
from almoner.session import materialize
from almoner.sources.tables import read_table

_SMALL_TABLE_BYTES = 64 << 20
_SALT_COL = "_salt"
# Using several salts per partition reduces the skew when two of a hot key's salts hash to the same task.
_SALTS_PER_PARTITION = 4


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning it to use all cores if it is small and has fewer files than cores."""
    table = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    files = table.inputFiles()
    if not 0 < len(files) < num_cores:
        return table
    total_bytes = sum(
        file["length"]
        for file in spark.read.format("binaryFile")
        .load(files)
        .select("length")
        .take(num_cores)
    )
    return table.repartition(num_cores) if total_bytes <= _SMALL_TABLE_BYTES else table


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from literals embedded in the query plan. ``schema`` looks like ``name: string, size: int``."""
    return spark.range(1, numPartitions=1).select(
        F.inline(collection_literal(list(rows), f"array<struct<{schema}>>"))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(texts: DataFrame) -> int:
    """Estimate the partition count for an in-memory sort: two per input split, and at least the session's setting."""
    return max(
        2 * texts.rdd.getNumPartitions(), get_shuffle_partitions(texts.sparkSession)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _add_salt(rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn(
        _SALT_COL, F.pmod(F.xxhash64(*salt_by), F.lit(num_salts)).cast("int")
    )


def _join_salted(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return salted.join(
        groups.withColumn(_SALT_COL, F.explode(_SALT_COL)), [*keys, _SALT_COL], "left"
    ).drop(_SALT_COL)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Groups are computed with partial aggregation and joined back to their rows, salted by the hash of
    ``salt_by``. Rows with a null key get null aggregates.
    """
    salted = _add_salt(rows, salt_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return _join_salted(
        salted,
        salted.groupBy(*keys).agg(
            *agg_exprs, F.collect_set(_SALT_COL).alias(_SALT_COL)
        ),
        keys,
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left join to ``lookup``, which must have one row per key, salting the join by the hash of ``salt_by``."""
    salted = _add_salt(rows, salt_by)
    salts_per_key = salted.groupBy(*keys).agg(F.collect_set(_SALT_COL).alias(_SALT_COL))
    return _join_salted(salted, salts_per_key.join(lookup, list(keys)), keys)


def text_hash() -> Column:
    """Hash the ``text`` column. Together with ``doc_id``, this identifies a document when ids are null or duplicated."""
    return F.xxhash64(quoted_col("text")).alias("text_hash")


def join_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Inner, semi or anti join ``docs`` to ``lookup`` on ``doc_id`` and ``text_hash``.

    If ``lookup`` is small enough to broadcast, the documents are not shuffled. Otherwise only the
    documents that pass a Bloom filter on the join keys are shuffled.
    """
    keys = ["doc_id", "text_hash"]
    materialized = materialize(lookup)
    can_broadcast = fits_broadcast(materialized)
    right_id = unique_column_name(docs, "listed_id")
    right_hash = unique_column_name(docs, "listed_hash")
    right = with_join_hint(
        materialized.withColumnsRenamed(dict(zip(keys, (right_id, right_hash)))),
        can_broadcast,
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(right_id)) & (
        text_hash() == F.col(right_hash)
    )
    if can_broadcast:
        return docs.join(right, join_condition, how).drop(right_id, right_hash)
    flagged = mark_bloom_matches(
        docs.select("doc_id", text_hash(), F.struct("*").alias("row")),
        materialized,
        keys,
        "likely",
    )
    joined = (
        flagged.filter("likely")
        .select("row.*")
        .join(right, join_condition, how)
        .drop(right_id, right_hash)
    )
    return (
        joined.union(flagged.filter("NOT likely").select("row.*"))
        if how == "left_anti"
        else joined
    )

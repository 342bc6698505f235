"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to the shared directory. All stages but the last preserve their input
columns, regardless of name; the last uses only ``doc_id`` and ``text``. Every stage handles texts of
any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.llm.decontamination import drop_contaminated
from almoner.llm.frames import read_texts
from almoner.llm.packing import packing_plan
from almoner.llm.quality import filter_by_ledger, write_ledger
from almoner.llm.simhash import drop_near_duplicates
from almoner.session import store, new_work_dir
from almoner.sources.tables import read_table


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text.

    Duplicate rows are kept or dropped together. The quality ledger for all documents is persisted in the
    shared directory, so other policies can be evaluated without rereading the corpus.
    """
    return filter_by_ledger(
        docs, write_ledger(docs, new_work_dir(spark, "quality-ledger"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; all wordless texts are one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into training sequences. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs

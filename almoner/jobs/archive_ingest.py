"""Incrementally extract archives into a document table, ingesting each archive once."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.filings.documents import is_return_document, extract_object_id
from almoner.operators.joins import anti_join, semi_join
from almoner.session import materialize
from almoner.sinks.warehouse import Warehouse
from almoner.sources.archives import summarize_archives, list_members, unpack

MEMBERS = "archive_members"
MANIFEST = "archive_manifest"
# Up to this many new names are pushed down to the scan as an IN filter; beyond that, a range filter is used.
_MAX_PUSHDOWN_NAMES = 1_000

log = logging.getLogger(__name__)


def filter_new_archives(archives_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return the archives not in ``ingested_df``. Names are compared first so the scan can skip old archive content."""
    name_col = F.col("archive_name")
    new_names_df = materialize(
        anti_join(archives_df.select(name_col), ingested_df, ["archive_name"])
    )
    pushdown_names = [
        row.archive_name for row in new_names_df.take(_MAX_PUSHDOWN_NAMES + 1)
    ]
    if len(pushdown_names) <= _MAX_PUSHDOWN_NAMES:
        return archives_df.filter(name_col.isin(pushdown_names))
    range_filter = name_col.between(
        *new_names_df.agg(F.min(name_col), F.max(name_col)).first()
    )
    return semi_join(archives_df.filter(range_filter), new_names_df, ["archive_name"])


def ingest_archives(warehouse: Warehouse, archives_df: DataFrame) -> int:
    """Write the documents of new archives, add those archives to the manifest, and return the run number.

    The manifest is written last. If a run fails before that, the retry reuses its run number and
    supersedes any documents it wrote, so no duplicates are created.
    """
    manifest = warehouse.table(MANIFEST)
    run_no = len(manifest.parts()) + 1
    new_archives_df = (
        archives_df
        if run_no == 1
        else filter_new_archives(archives_df, manifest.read())
    )
    members_df = unpack(
        list_members(new_archives_df).withColumn(
            "wanted", is_return_document(F.col("member_name"))
        )
    )
    written_df = warehouse.spark.read.parquet(
        warehouse.table(MEMBERS).put(members_df, f"run-{run_no}")
    )
    manifest_path = manifest.put(
        summarize_archives(written_df).withColumn("run_no", F.lit(run_no)),
        f"run-{run_no}",
    )
    log.info("run %d entered its archives in %s", run_no, manifest_path)
    return run_no


def read_ingested_documents(warehouse: Warehouse) -> DataFrame:
    """Read the documents of all ingested archives in the schema that ``FileStore`` expects."""
    documents_df = warehouse.table(MEMBERS).read().filter(F.col("text").isNotNull())
    return documents_df.select(
        F.concat_ws("/", "archive_name", "member_name").alias("file_path"),
        "filing_year",
        "archive_name",
        extract_object_id(F.col("member_name")).alias("object_id"),
        F.col("text").alias("xml_text"),
    )

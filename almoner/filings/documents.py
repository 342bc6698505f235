"""Locate the XML documents for returns in ZIP archives or standalone files."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import base_name, id_from_path
from almoner.operators.joins import join_evenly, semi_join
from almoner.operators.partitions import spread
from almoner.operators.ranking import latest_per_key
from almoner.operators.rows import union_all
from almoner.session import materialize
from almoner.sources.archives import (
    DECOMPRESSORS,
    MAX_MEMBER_BYTES,
    Decompressors,
    list_members,
    flag_wanted_members,
    unpack,
)

DOCUMENT_SUFFIX = "_public.xml"
CURRENT = "current"
PREVIOUS = "previous"
MISSING = "missing"


def is_return_document(member_name: Column) -> Column:
    """Check whether an archive member is a top-level file with the return document suffix."""
    return member_name.endswith(DOCUMENT_SUFFIX) & ~member_name.contains("/")


def extract_object_id(document_name: Column) -> Column:
    """Extract a return's object ID from its document name."""
    return F.left(document_name, F.length(document_name) - len(DOCUMENT_SUFFIX))


def with_object_id(files: DataFrame) -> DataFrame:
    """Repartition standalone XML files for parallel parsing and derive ``object_id`` from each path."""
    return spread(files, "file_path").withColumn(
        "object_id", id_from_path(F.col("file_path"))
    )


def _document_names(requested_ids: DataFrame) -> DataFrame:
    names = requested_ids.select(
        F.concat("object_id", F.lit(DOCUMENT_SUFFIX)).alias("member_name")
    )
    return names.filter(is_return_document(F.col("member_name")))


def _filter_years(df: DataFrame, years: Collection[int] | None) -> DataFrame:
    return df if years is None else df.filter(F.col("filing_year").isin(*years))


class DocumentStore(Protocol):
    """A source of return documents, organised by delivery year."""

    def read(
        self,
        requested_ids: DataFrame,
        years: Collection[int] | None = None,
        with_text: bool = True,
    ) -> DataFrame:
        """Read all copies delivered in ``years`` of the documents whose ``object_id`` is in ``requested_ids``.

        The output columns are ``source``, ``filing_year``, ``object_id``, ``xml_text`` and ``error``.
        A row with a non-null ``error`` represents a read failure rather than a document. If
        ``with_text`` is false, documents are only checked and ``xml_text`` is null.
        """


@dataclass(frozen=True)
class ArchiveStore:
    """Document store backed by top-level ZIP archive members; ``source`` is the archive name."""

    archives: DataFrame
    decompressors: Decompressors = field(default_factory=lambda: DECOMPRESSORS)
    max_member_bytes: int = MAX_MEMBER_BYTES

    def _marked(
        self, requested_ids: DataFrame, years: Collection[int] | None
    ) -> DataFrame:
        return flag_wanted_members(
            list_members(_filter_years(self.archives, years)),
            _document_names(requested_ids),
        )

    def members(
        self,
        requested_ids: DataFrame,
        years: Collection[int] | None = None,
        with_text: bool = True,
    ) -> DataFrame:
        """List all archive members for the given years, decompressing only the requested documents."""
        return unpack(
            self._marked(requested_ids, years),
            self.decompressors,
            with_text,
            self.max_member_bytes,
        )

    def read(
        self,
        requested_ids: DataFrame,
        years: Collection[int] | None = None,
        with_text: bool = True,
    ) -> DataFrame:
        """See ``DocumentStore.read``."""
        selected_members = self._marked(requested_ids, years).filter(
            F.col("wanted") | F.col("error").isNotNull()
        )
        return unpack(
            selected_members, self.decompressors, with_text, self.max_member_bytes
        ).select(
            F.col("archive_name").alias("source"),
            "filing_year",
            F.when(F.col("wanted"), extract_object_id(F.col("member_name"))).alias(
                "object_id"
            ),
            F.col("text").alias("xml_text"),
            "error",
        )


@dataclass(frozen=True)
class FileStore:
    """Document store backed by rows of ``file_path``, ``filing_year`` and ``xml_text``; ``source`` is the path."""

    files: DataFrame

    def read(
        self,
        requested_ids: DataFrame,
        years: Collection[int] | None = None,
        with_text: bool = True,
    ) -> DataFrame:
        """See ``DocumentStore.read``."""
        files = spread(_filter_years(self.files, years), "file_path")
        named_files = files.withColumn("member_name", base_name(F.col("file_path")))
        return semi_join(
            named_files, _document_names(requested_ids), ["member_name"]
        ).select(
            F.col("file_path").alias("source"),
            "filing_year",
            extract_object_id(F.col("member_name")).alias("object_id"),
            F.when(F.lit(with_text), F.col("xml_text")).alias("xml_text"),
            F.lit(None).cast("string").alias("error"),
        )


def get_delivery_years(years: Collection[int]) -> set[int]:
    """Return the delivery years to search: each filing year and the year before it."""
    return {*years, *(year - 1 for year in years)}


def select_preferred_copies(copies: DataFrame, years: Collection[int]) -> DataFrame:
    """Deduplicate to one copy per filing year and object ID, adding the ``delivered`` year and ``found_in``.

    Copies delivered in the filing year take precedence over the previous year's, with ties broken
    by the greatest ``source``. Parse the copies first where possible to avoid shuffling their XML.
    Rows with an ``error`` pass through with a null filing year, so one pass also yields the error report.
    """
    is_valid = F.col("error").isNull()
    delivery_year = F.col("delivered")
    filing_year = F.col("filing_year")
    candidates = (
        copies.withColumnRenamed("filing_year", "delivered")
        .withColumn(
            "filing_year",
            F.explode_outer(
                F.when(is_valid, F.array(delivery_year, delivery_year + 1))
            ),
        )
        .filter(filing_year.isin(*years) | ~is_valid)
        .withColumn(
            "damaged",
            F.when(~is_valid, F.concat_ws("/", delivery_year, "source", "error")),
        )
    )
    preferred = latest_per_key(
        candidates, ["filing_year", "object_id", "damaged"], ["delivered", "source"]
    )
    return preferred.withColumn(
        "found_in", F.when(delivery_year == filing_year, CURRENT).otherwise(PREVIOUS)
    ).drop("damaged")


def resolve_documents(
    matched_index: DataFrame, store: DocumentStore, year: int
) -> DataFrame:
    """Return ``found_in`` and ``source`` (null if missing) for each object ID in the year's index rows."""
    requested_ids = (
        _filter_years(matched_index, [year]).select("object_id").dropna().distinct()
    )
    preferred = select_preferred_copies(
        store.read(requested_ids, get_delivery_years([year]), with_text=False).drop(
            "xml_text"
        ),
        [year],
    )
    resolved = requested_ids.join(
        _filter_years(preferred, [year]), "object_id", "left"
    ).fillna({"found_in": MISSING})
    return resolved.select("object_id", "found_in", "source")


def find_missing_returns(
    matched_index: DataFrame, stores: Sequence[DocumentStore]
) -> DataFrame:
    """Return index rows with no stored document for their filing year or the previous one, adding ``held_other_year``."""
    copies = union_all(
        store.read(matched_index, with_text=False) for store in stores
    ).filter(F.col("error").isNull())
    years_by_document = copies.groupBy("object_id").agg(
        F.collect_set("filing_year").alias("held_years")
    )
    is_available = F.arrays_overlap(
        "held_years", F.array("filing_year", F.col("filing_year") - 1)
    )
    return (
        join_evenly(
            matched_index, materialize(years_by_document), ["object_id"], "left"
        )
        .filter(~is_available.eqNullSafe(True))
        .select(
            *matched_index.columns,
            F.col("held_years").isNotNull().alias("held_other_year")
        )
    )

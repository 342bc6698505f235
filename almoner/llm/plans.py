"""Predefined corpus queries. Each takes a SparkSession and the directory that contains the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import (
    alignment,
    chat,
    decontamination,
    infilling,
    licenses,
    packing,
    quality,
    sharding,
    simhash,
    style_tree,
    token_store,
    url_filter,
    warc,
)
from almoner.llm.frames import read_texts
from almoner.llm.url_filter import UrlRule
from almoner.session import store, new_work_dir
from almoner.sources.tables import read_table

SHARDS = 64
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archives = warc.write_warc(
        read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc")
    )
    records_df = warc.resolve_revisits(warc.read_warc(archives, with_payloads=False))
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal, and the smallest id among its near copies."""
    groups_df = simhash.near_duplicate_groups(read_texts(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token IDs."""
    return packing.packing_plan(read_texts(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard licenses each document matches or declares, comma-separated, and the strictest category."""
    scanned_df = licenses.scan_licenses(read_texts(spark, data_dir, "documents"))
    return scanned_df.withColumn("licenses", F.array_join("licenses", ","))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages and a digest of the matched item IDs."""
    docs = read_texts(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    n_matched_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turn in ChatML with its position and loss start, skipping conversations that are a prefix of another."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the junk and spam reputation of its host and domain."""
    reputation = url_filter.fit_reputation(
        url_filter.label_pages_by_content(read_texts(spark, data_dir, "pages"))
    )
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), reputation, URL_RULES
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length in code points."""
    extracted_df = style_tree.extract_main_text(read_texts(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, then read back each document's slot and shard."""
    docs = read_table(spark, data_dir, "documents")
    shard_table = sharding.ShardTable.even(SHARDS)
    return sharding.write_shards(
        docs, new_work_dir(spark, "shards"), shard_table
    ).select("doc_id", "slot", "shard")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its filter results under the base and current policies."""
    metrics_df = store(
        quality.build_ledger(read_texts(spark, data_dir, "documents")), "ledger"
    )
    results_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(*leading_cols, *results_df.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the documents that fail it and those the current policy would keep without it."""
    return quality.rule_ablations(
        quality.build_ledger(read_texts(spark, data_dir, "documents"))
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies, returning counts, frequency scores and a digest of the groups."""
    aligned_df = alignment.align_tokens(read_texts(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    scored_df = alignment.score_links(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token IDs to compressed files, then read back each document's location and checksum."""
    written_store = token_store.write_token_store(
        read_table(spark, data_dir, "documents"), new_work_dir(spark, "tokens")
    )
    return written_store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with digests of the output and restored text."""
    return infilling.fill_in_middle(
        read_table(spark, data_dir, "documents"), with_output=False
    )

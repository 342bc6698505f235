"""End-to-end tests for the pipeline stages, and tests for their shared join helpers."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from almoner.llm import quality
from almoner.llm.frames import (
    join_documents,
    salted_left_join,
    text_hash,
    with_group_aggregates,
)
from almoner.llm.packing import assemble_sequences, pack_pieces
from almoner.llm.sharding import ShardTable, write_shards
from almoner.llm.style_tree import extract_main_text
from almoner.llm.tokens import tokenize_pieces
from almoner.session import temporary_conf, store
from almoner.sources.tables import read_table
from tests.llm import plain
from tests.llm.support import (
    documents,
    generate_text,
    count_shuffled_rows,
    sorted_tuples,
    with_clashing_columns,
    disable_broadcast_joins,
)
from tests.support import read_table_records


def test_pipeline_applies_all_filters_before_packing(spark, data_dir):
    ledger_df = quality.apply_policy(
        quality.build_ledger(read_table(spark, data_dir, "documents"))
    )
    passing_ids = {row.doc_id for row in ledger_df.filter("kept").collect()}
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(data_dir, "documents")
        if row["doc_id"] in passing_ids
    }
    deduplicated_ids = set(plain.near_duplicate_roots(texts).values())
    find_overlaps = plain.make_overlap_finder(
        (row["item_id"], row["text"])
        for row in read_table_records(data_dir, "benchmark")
    )
    decontaminated_texts = {
        doc_id: texts[doc_id]
        for doc_id in deduplicated_ids
        if not find_overlaps(texts[doc_id])[0]
    }
    assert (
        ledger_df.count()
        > len(passing_ids)
        > len(deduplicated_ids)
        > len(decontaminated_texts)
    )

    packed = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        plain.checksummed_pieces(decontaminated_texts)
    )
    assert (
        plain.count_sequences(packed, 2048)
        < sum(row.length for row in packed) / 2048 + 2
    )


def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, data_dir):
    valid_text = generate_text(1, 40)
    benchmark_text = read_table_records(data_dir, "benchmark")[0]["text"]
    rows = [
        (1, valid_text),
        (1, valid_text),
        (None, generate_text(2, 40)),
        (3, None),
        (4, ""),
        (5, benchmark_text),
        (6, generate_text(3, 100_000)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "kept", "fingerprint", "spans", "length"
    )
    expected_ids = [
        [1, 1, None, 5],
        [1, None, 3, 5],
        [1, 1, None, 3, 4],
        [1, 1, None, 3, 4, 5],
    ]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected_ids, strict=True):
        result_df = store(stage(spark, docs_df, data_dir), name)
        per_document_df = (
            result_df.filter("piece = 0")
            if stage is corpus_pipeline.pack_sequences
            else result_df
        )
        assert sorted_tuples(
            per_document_df.select("doc_id").collect()
        ) == sorted_tuples(zip([*ids, 6]))
        assert (
            result_df.dtypes == docs_df.dtypes
            or stage is corpus_pipeline.pack_sequences
        )
        assert (
            store(
                stage(spark, store(docs_df.limit(0), "empty"), data_dir), name
            ).count()
            == 0
        )


def test_operators_compose_from_pages_to_sharded_sequences(
    spark, small_data_dir, tmp_path
):
    articles_df = extract_main_text(
        read_table(spark, small_data_dir, "pages")
    ).withColumnRenamed("page_id", "doc_id")
    filtered_df = store(quality.filter_by_policy(articles_df), "passing")
    sequences_df = assemble_sequences(pack_pieces(tokenize_pieces(filtered_df)))
    written_df = write_shards(
        sequences_df, str(tmp_path / "sequences"), ShardTable.even(4), key="sequence_id"
    )
    expected_tokens = sum(
        piece[3]
        for row in filtered_df.collect()
        for piece in plain.pieces(row.doc_id, row.text)
    )
    assert sum(len(row.ids) for row in written_df.collect()) == 4 * expected_tokens > 0


@pytest.mark.parametrize("how", ["left_anti", "left_semi", "inner"])
def test_non_broadcast_join_shuffles_only_matching_texts(spark, how):
    rows = [
        (None, None),
        (None, "listed"),
        (1, "listed"),
        (1, "listed"),
        *((n, f"text {n}") for n in range(500)),
    ]
    docs_df = store(
        with_clashing_columns(
            documents(spark, rows), "row", "likely", "_word", "text_hash"
        ),
        "docs",
    )
    is_match = F.coalesce(F.col("text") == "listed", F.lit(True))
    expected_df = docs_df.filter(~is_match if how == "left_anti" else is_match)
    with disable_broadcast_joins(spark), temporary_conf(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = join_documents(
            docs_df,
            docs_df.filter(is_match).select("doc_id", text_hash()).distinct(),
            how,
        )
        assert joined_df.dtypes == docs_df.dtypes and sorted_tuples(
            joined_df.collect()
        ) == sorted_tuples(expected_df.collect())
    assert count_shuffled_rows(joined_df, "text") == 4


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr(
        "id", "CASE WHEN id = 1 THEN NULL WHEN id < 10 THEN id ELSE 0 END AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "IF(id = 0, 7991, 1) AS size")
    is_hot = F.col("size") == 7991
    with disable_broadcast_joins(spark), temporary_conf(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        with_counts_df = with_group_aggregates(
            skewed_df, ["key"], ["id"], size=F.count("*")
        )
        for joined_df in (
            with_counts_df,
            salted_left_join(skewed_df, lookup_df, ["key"], ["id"]),
        ):
            partition_counts = (
                joined_df.groupBy(F.spark_partition_id())
                .agg(F.count("*"), F.count_if(is_hot))
                .collect()
            )
            assert [sum(row[n] for row in partition_counts) for n in (1, 2)] == [
                8000,
                7991,
            ]
            assert max(row[1] for row in partition_counts) < 8000 / 3

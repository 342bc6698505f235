"""Test quality ledger metrics against a reference implementation and policies against the labels."""

from dataclasses import replace

import pytest

from almoner.llm import plans, quality
from tests.llm.plain import compute_base_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_records, read_table_records

# One synthetic text per rule, each failing only that rule.
FAILING_TEXTS = {
    "too_short": "just a few words",
    "repeated_phrases": generate_text(1, 20) + " " + generate_text(1, 20),
    "repeated_lines": generate_text(2, 200) + "\nmenu" * 5,
    "symbol_heavy": generate_text(3, 40).replace(" ", "### "),
    "shouting": generate_text(4, 40).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "odd_word_length": " ".join(word * 6 for word in generate_text(5, 40).split()),
    "abusive": generate_text(6, 40) + " you Idiot, you moron!",
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(9, 20).split()),
}


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        *FAILING_TEXTS.values(),
        generate_text(7, 50),
        generate_text(8, 50) + " take the trash out",
        "SHORT AND LOUD",
    ]
    return quality.build_ledger(documents(spark, enumerate(texts))).cache()


def test_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + seed, vocabulary=2 + seed % 3) for seed in range(80)),
        generate_text(0, 200_000, 12),
    ]
    for row in collect_records(
        quality.build_ledger(documents(spark, enumerate(texts)))
    ):
        assert row.items() >= compute_base_metrics(texts[row["doc_id"]]).items()


def test_each_rule_sets_its_own_bit(ledger):
    rows = sorted(
        quality.apply_policy(ledger)
        .select("doc_id", "failure_bits", "rejected_by", "kept")
        .collect()
    )
    assert [row[1:] for row in rows] == [
        *((rule.mask, rule.name, False) for rule in quality.RULES),
        (0, "", True),
        (0, "", True),
        (0b10001, "too_short,shouting", False),
    ]


def test_ablations_match_policy_with_and_without_each_rule(ledger):
    policy = quality.PROSE_POLICY
    failure_masks = [row.failure_bits for row in ledger.collect()]
    ablations = {
        row.rule: row for row in quality.rule_ablations(ledger, policy).collect()
    }
    for rule in quality.RULES:
        assert ablations[rule.name].in_policy == (rule in policy.rules)
        assert ablations[rule.name].n_failed == sum(
            bool(bits & rule.mask) for bits in failure_masks
        )
        assert ablations[rule.name].kept_with == sum(
            not bits & (policy.mask | rule.mask) for bits in failure_masks
        )
        assert ablations[rule.name].kept_without == sum(
            not bits & policy.mask & ~rule.mask for bits in failure_masks
        )


def test_policy_comparison_and_threshold_changes_require_only_ledger(ledger):
    comparison_df = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.CURRENT_POLICY
    ).drop("words")
    assert sorted_tuples(comparison_df.collect()) == [
        (False, False, 3),
        (True, False, 7),
        (True, True, 2),
    ]
    stricter_df = quality.mark_failures(
        ledger, [replace(quality.TOO_SHORT, fails_when="n_words < 100")]
    )
    assert stricter_df.filter("failure_bits = 0").count() == 1


def test_rejects_duplicate_or_out_of_range_rule_bits(ledger):
    with pytest.raises(ValueError, match="share a bit"):
        quality.mark_failures(
            ledger, [quality.TOO_SHORT, replace(quality.EXCESSIVE_CAPS, bit=0)]
        )
    with pytest.raises(ValueError, match="0 to 62"):
        replace(quality.EXCESSIVE_CAPS, bit=63)


def test_filter_preserves_rows_and_parses_each_text_once(spark):
    valid_text = generate_text(1, 30)
    rows = [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")]
    docs_df = with_clashing_columns(
        documents(spark, rows), "n_words", "failure_bits", "document"
    )
    filtered_df = quality.filter_by_policy(docs_df.repartition(2))
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_tuples(filtered_df.collect()) == sorted_tuples(docs_df.collect()[:3])
    assert (
        get_physical_plan(quality.filter_by_policy(docs_df.repartition(2))).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_persisted_ledger_is_reused_across_policies_without_recomputing_metrics(
    spark, tmp_path
):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30),
        None,
        "",
        *FAILING_TEXTS.values(),
    ]
    rows = [(doc_id, text) for doc_id in (1, None) for text in texts]
    docs_df = with_clashing_columns(documents(spark, rows), "failure_bits", "text_hash")
    ledger_df = quality.write_ledger(docs_df, str(tmp_path / "ledger"))
    row_counts = []
    for policy in (quality.BASE_POLICY, quality.CURRENT_POLICY):
        filtered_df = quality.filter_by_ledger(docs_df, ledger_df, policy)
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and "regexp_extract_all" not in get_physical_plan(filtered_df)
        )
        assert sorted_tuples(actual := filtered_df.collect()) == sorted_tuples(
            quality.filter_by_policy(docs_df, policy).collect()
        )
        row_counts.append(len(actual))
    assert ledger_df.count() == len(rows) > row_counts[0] > row_counts[1] > 0


def test_empty_table(spark):
    empty_df = quality.build_ledger(documents(spark, []))
    assert empty_df.count() == quality.rule_ablations(empty_df).count() == 0


def test_full_table_matches_reference_metrics_and_labels(spark, data_dir):
    verdicts = {
        row["doc_id"]: row
        for row in collect_records(plans.quality_verdicts(spark, data_dir))
    }
    for document in read_table_records(data_dir, "documents"):
        row, metrics = verdicts[document["doc_id"]], compute_base_metrics(
            document["text"]
        )
        assert row.items() >= metrics.items()
        assert row["base_failed"] == (
            metrics["n_words"] < 10
            or 5 * metrics["n_repeat_words"] > metrics["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_rows = [
        label | verdicts[label["doc_id"]]
        for label in read_table_records(data_dir, "labels")
    ]
    assert all(
        row["kept"]
        for row in labelled_rows
        if (row["quality"], row["toxic"], row["base_failed"]) == (1, 0, False)
    )
    low_quality_kept_flags = [
        row["kept"] for row in labelled_rows if row["quality"] == 0
    ]
    assert sum(low_quality_kept_flags) <= 0.03 * len(low_quality_kept_flags)


def test_full_table_ablations_are_consistent_with_verdicts(spark, data_dir):
    failures_per_doc = [
        set(row.rejected_by.split(",")) - {""}
        for row in plans.quality_verdicts(spark, data_dir).collect()
    ]
    ablations = plans.quality_ablations(spark, data_dir).filter("in_policy").collect()
    assert {row.rule for row in ablations} >= set().union(*failures_per_doc) != set()
    for row in ablations:
        assert (row.n_failed, row.kept_with) == (
            sum(row.rule in failed_rules for failed_rules in failures_per_doc),
            failures_per_doc.count(set()),
        )
        assert row.kept_without == sum(
            failed_rules <= {row.rule} for failed_rules in failures_per_doc
        )

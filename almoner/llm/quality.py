"""Text quality filtering based on a ledger of per-document metrics and rule failure bitmasks.

Texts are scanned once. Applying policies, comparing them and running rule ablations are then bitwise
operations on the ledger, and new thresholds need only the stored metrics. Implemented entirely in Spark SQL.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal
from almoner.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    bind,
    ngram_hashes,
    null_to_empty,
    make_struct,
    elements_at,
    expand_struct,
    extract_words,
)
from almoner.llm.frames import join_documents, unique_column_name, text_hash

PHRASE_WORDS = 5

# Common English insults. Several are harmless alone, so the rule requires multiple distinct ones and a minimum density.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum scumbag stupid trash worthless"
).split()
_ATTACHED_PUNCTUATION = '.,!?"'


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that is true when a document fails. Never reuse a ``bit`` (0 to 62)."""

    bit: int
    name: str
    fails_when: str

    def __post_init__(self):
        if not 0 <= self.bit <= 62:
            raise ValueError(f"rule {self.name} needs a bit from 0 to 62")

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


TOO_SHORT = Rule(0, "too_short", "n_words < 10")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words")
REPEATED_LINES = Rule(2, "repeated_lines", "100 * n_dup_lines > 50 * n_lines")
SYMBOL_HEAVY = Rule(3, "symbol_heavy", "100 * n_symbols > 20 * n_words")
EXCESSIVE_CAPS = Rule(4, "shouting", "100 * n_capitals > 40 * word_chars")
FEW_LETTERS = Rule(5, "few_letters", "100 * n_non_letters > 75 * word_chars")
ABNORMAL_WORD_LENGTH = Rule(
    6, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"
)
ABUSIVE = Rule(7, "abusive", "n_distinct_insults >= 2 AND 100 * n_insults >= n_words")
CONSECUTIVE_REPEATS = Rule(8, "stuttering", "100 * n_echoes > 40 * n_words")

BASE_POLICY = Policy("v1-base", (TOO_SHORT, REPEATED_PHRASES))
PROSE_POLICY = Policy(
    "v2-prose",
    (
        *BASE_POLICY.rules,
        REPEATED_LINES,
        SYMBOL_HEAVY,
        EXCESSIVE_CAPS,
        FEW_LETTERS,
        ABNORMAL_WORD_LENGTH,
    ),
)
CIVIL_POLICY = Policy("v3-civil", (*PROSE_POLICY.rules, ABUSIVE))
CURRENT_POLICY = Policy("v4-fluent", (*CIVIL_POLICY.rules, CONSECUTIVE_REPEATS))
POLICIES = (BASE_POLICY, PROSE_POLICY, CIVIL_POLICY, CURRENT_POLICY)
RULES = tuple(dict.fromkeys(rule for policy in POLICIES for rule in policy.rules))


def _length_without(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"{char_class}+", ""))


def _duplicate_values(
    values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array and return the elements that match an adjacent element according to ``is_equal``."""

    def filter_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: is_equal(x, F.get(sorted_values, i - 1))
            | is_equal(x, F.get(sorted_values, i + 1)),
        )

    return bind(F.sort_array(values), filter_duplicates)


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Hashes rule out most texts, and most n-grams in the remaining ones; the candidates left are compared exactly.
    """

    def phrase_at(start: Column) -> Column:
        return make_struct(
            phrase=F.concat_ws(" ", *elements_at(words, start, PHRASE_WORDS)),
            start=start,
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(PHRASE_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        # Pack 32 hash bits above each start index so that the n-grams can be sorted as plain longs.
        packed = F.transform(
            hashes,
            lambda ngram_hash, start: F.shiftleft(ngram_hash, 32).bitwiseOR(start),
        )
        candidates = _duplicate_values(
            packed, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        )
        phrases = F.transform(
            candidates,
            lambda candidate: phrase_at(candidate.bitwiseAND(2**31 - 1).cast("int")),
        )
        repeated = _duplicate_values(phrases, lambda a, b: a["phrase"] == b["phrase"])
        has_duplicate_hashes = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicate_hashes,
            bind(F.sort_array(repeated["start"]), count_covered_words),
        ).otherwise(0)

    return bind(ngram_hashes(words, PHRASE_WORDS), count_from_hashes)


def compute_text_metrics(text: Column, insults: Sequence[str] = INSULTS) -> Column:
    """Return a struct of the metrics the rules use, computed on the full text. All are 0 for null or empty text.

    Words are split on ASCII whitespace and lines on ``\\n``; blank lines are not counted. ``n_echoes``
    counts the words that are equal to the preceding word.
    """
    text = null_to_empty(text)

    def normalize_word(word: Column) -> Column:
        return F.lower(F.btrim(word, F.lit(_ATTACHED_PUNCTUATION)))

    def build_metrics(words: Column, lines: Column, matched_insults: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _length_without(text, "[^#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": F.size(lines),
            "n_capitals": _length_without(text, r"\P{Lu}"),
            "n_non_letters": _length_without(text, r"[\p{L}\s\p{M}]"),
            "n_insults": F.size(matched_insults),
            "n_distinct_insults": F.size(F.array_distinct(matched_insults)),
            "n_echoes": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    def compute_from_words(words: Column) -> Column:
        matched_insults = F.transform(
            F.filter(words, lambda word: normalize_word(word).isin(*insults)),
            normalize_word,
        )
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        )
        return bind(
            F.array(lines, matched_insults),
            lambda arrays: build_metrics(words, arrays[0], arrays[1]),
        )

    return bind(extract_words(text), compute_from_words)


def _failure_bits(rules: Sequence[Rule]) -> Column:
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules share a bit")
    bits = (F.when(F.expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0).cast("long"))


def mark_failures(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute ``failure_bits`` from the metrics. Use on a stored ledger to try new thresholds without the texts."""
    return metrics_df.withColumn("failure_bits", _failure_bits(rules))


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``failure_bits`` for each document, without a shuffle.

    Produces one row per input row, including duplicate rows and null ids. Columns other than
    ``doc_id`` and ``text`` are ignored. Null or empty text fails as too short, long text is never
    truncated, and empty input returns an empty DataFrame.
    """
    return mark_failures(
        docs.select(
            "doc_id", expand_struct(compute_text_metrics(F.col("text"), insults))
        ),
        rules,
    )


def write_ledger(
    docs: DataFrame,
    output_dir: str,
    rules: Sequence[Rule] = RULES,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Write the ledger to a new directory, adding ``text_hash`` to distinguish rows with null or duplicate ids."""
    ledger = mark_failures(
        docs.select(
            "doc_id",
            text_hash(),
            expand_struct(compute_text_metrics(F.col("text"), insults)),
        ),
        rules,
    )
    ledger.write.parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(ledger.schema).parquet(output_dir)


def filter_by_ledger(
    docs: DataFrame, ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Drop the rows that the policy rejects according to a stored ledger, without recomputing metrics.

    Duplicate rows get the same result, rows missing from the ledger are kept, and all columns are preserved.
    """
    rejected = (
        ledger.filter(~policy.keeps(F.col("failure_bits")))
        .select("doc_id", "text_hash")
        .distinct()
    )
    return join_documents(docs, rejected, "left_anti")


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``rejected_by``, a comma-separated list of the policy's failed rules."""
    bits = F.col("failure_bits")
    failed_rules = (
        F.when(bits.bitwiseAND(rule.mask) != 0, rule.name) for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "rejected_by": F.concat_ws(",", *failed_rules),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Filter by the policy in one pass without storing a ledger. Input columns are preserved whatever their names."""
    row_col = unique_column_name(docs, "document")
    metrics_df = docs.select(
        F.struct("*").alias(row_col),
        expand_struct(compute_text_metrics(F.col("text"), insults)),
    )
    return (
        mark_failures(metrics_df, policy.rules)
        .filter(policy.keeps(F.col("failure_bits")))
        .select(f"{row_col}.*")
    )


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_where(col_name: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each rule, count the documents that fail it and those the policy would keep with and without it.

    An empty ledger returns an empty DataFrame.
    """
    masks = collection_literal(
        {rule.name: rule.mask for rule in rules}, "map<string, long>"
    )
    bits, mask = F.col("failure_bits"), F.col("mask")
    fails_rule = bits.bitwiseAND(mask) != 0
    passes_others = policy.keeps(bits.bitwiseAND(F.bitwise_not(mask)))
    return (
        _aggregate_by_failure_bits(ledger)
        .select("*", F.explode(masks).alias("rule", "mask"))
        .groupBy("rule", (~policy.keeps(mask)).alias("in_policy"))
        .agg(
            _sum_where("documents", fails_rule).alias("n_failed"),
            _sum_where("documents", passes_others & ~fails_rule).alias("kept_with"),
            _sum_where("documents", passes_others).alias("kept_without"),
            _sum_where("words", passes_others & fails_rule).alias("words_at_stake"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count ``documents`` and ``words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    bits = F.col("failure_bits")
    group_cols = old_policy.keeps(bits).alias("kept_before"), new_policy.keeps(
        bits
    ).alias("kept_after")
    return (
        _aggregate_by_failure_bits(ledger)
        .groupBy(*group_cols)
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )

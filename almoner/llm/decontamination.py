"""Detect benchmark passages in training documents by winnowing, using only Spark SQL.

The fingerprint of a window of words is its minimum n-gram hash. Adjacent windows usually share a
fingerprint, so a text has far fewer fingerprints than windows. Identical windows always have the same
fingerprint, so there are no false negatives. When a document fingerprint matches a benchmark
fingerprint, the hit is expanded to the windows that produced it, which are then compared word for word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.expressions import (
    ascii_lower,
    bind,
    ngram_hashes,
    indices,
    make_struct,
    elements_at,
    expand_struct,
    extract_words,
)
from almoner.llm.frames import join_documents, text_hash
from almoner.operators.joins import fits_broadcast, join_evenly, mark_bloom_matches
from almoner.operators.rows import union_all
from almoner.session import materialize, store

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words() -> Column:
    return extract_words(ascii_lower(F.col("text")), _WORD_PATTERN)


def winnow(words: Column, width: int, ngram_words: int = NGRAM_WORDS) -> Column:
    """Return one struct per run of consecutive ``width``-word windows with the same minimum n-gram hash.

    Each struct holds that ``fingerprint``, the ``width``, and the start indices of the run's ``first``
    and ``last`` windows.
    """
    ngram_words = min(ngram_words, width)

    def sliding_min(hashes: Column) -> Column:
        if ngram_words == width:
            return hashes
        window_starts = indices(F.size(words) - (width - 1))
        return F.transform(
            window_starts,
            lambda start: F.least(*elements_at(hashes, start, width - ngram_words + 1)),
        )

    def run_length_encode(min_hashes: Column) -> Column:
        def build_runs(run_starts: Column) -> Column:
            def build_run(first: Column, run_index: Column) -> Column:
                last = (
                    F.coalesce(F.get(run_starts, run_index + 1), F.size(min_hashes)) - 1
                )
                return make_struct(
                    fingerprint=min_hashes[first],
                    width=F.lit(width),
                    first=first,
                    last=last,
                )

            return F.transform(run_starts, build_run)

        change_indices = F.filter(
            indices(F.size(min_hashes)),
            lambda i: ~min_hashes[i].eqNullSafe(F.get(min_hashes, i - 1)),
        )
        return bind(change_indices, build_runs)

    return bind(bind(ngram_hashes(words, ngram_words), sliding_min), run_length_encode)


def _expand_windows(words: Column, runs: Column, max_width: int) -> Column:
    """Expand runs into windows, each with its ``fingerprint``, ``start``, ``width`` and ``passage`` text."""

    def build_window(run: Column, start: Column) -> Column:
        passage_words = (
            F.when(run["width"] > offset, word)
            for offset, word in enumerate(elements_at(words, start, max_width))
        )
        passage = F.concat_ws(" ", *passage_words)
        return make_struct(
            fingerprint=run["fingerprint"],
            start=start,
            width=run["width"],
            passage=passage,
        )

    def expand_run(run: Column) -> Column:
        return F.transform(
            F.sequence(run["first"], run["last"]),
            lambda start: build_window(run, start),
        )

    return F.flatten(F.transform(runs, expand_run))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, ngram_words: int
) -> DataFrame:
    def build_windows(words: Column) -> Column:
        item_width = F.least(F.size(words), F.lit(window_words))
        width_cases = (
            F.when(item_width == width, winnow(words, width, ngram_words))
            for width in range(1, window_words + 1)
        )
        return _expand_windows(words, F.coalesce(*width_cases), window_words)

    return (
        benchmark.select("item_id", F.inline(bind(_words(), build_windows)))
        .drop("start")
        .distinct()
    )


def _scan(
    docs: DataFrame, fingerprints: DataFrame, widths: Sequence[int], ngram_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and ``hits``, the runs that match a benchmark fingerprint.

    If the fingerprints are too large to broadcast, runs are pruned with a Bloom filter before being
    stored and shuffled.
    """

    def fingerprint_words(words: Column) -> Column:
        runs = F.concat(*(winnow(words, width, ngram_words) for width in widths))
        return make_struct(n_words=F.size(words).cast("long"), runs=runs)

    doc_keys = ["doc_id", "text_hash", "n_words"]
    join_keys = ["fingerprint", "width"]
    winnowed = docs.select(
        "doc_id", text_hash(), expand_struct(bind(_words(), fingerprint_words))
    )
    runs = winnowed.select(*doc_keys, F.inline_outer("runs"))
    lookup = materialize(fingerprints.withColumn("is_hit", F.lit(True)))
    is_first_or_null_run = F.coalesce("first", F.lit(0)) == 0
    if not (can_broadcast := fits_broadcast(lookup)):
        candidates = mark_bloom_matches(runs, lookup, join_keys, "likely").filter(
            F.col("likely") | is_first_or_null_run
        )
        runs = store(candidates.drop("likely"), "likely-runs")
    joined = join_evenly(runs, lookup, join_keys, "left", can_broadcast)
    hit = F.when(F.col("is_hit"), F.struct(*join_keys, "first", "last"))
    return (
        joined.filter(F.col("is_hit") | is_first_or_null_run)
        .groupBy(*doc_keys)
        .agg(F.collect_set(hit).alias("hits"))
    )


def _merge_spans(windows: Column) -> Column:
    """Merge overlapping and adjacent windows into half-open word spans [``start``, ``end``)."""

    def build_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        lasts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            starts, lasts, lambda start, last: make_struct(start=start, end=last + 1)
        )

    covered_positions = F.transform(
        windows,
        lambda window: F.sequence(
            window["start"], window["start"] + window["width"] - 1
        ),
    )
    return bind(
        F.sort_array(F.array_distinct(F.flatten(covered_positions))), build_spans
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Find windows of benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Matching
    ignores ASCII case and punctuation. ``ngram_words`` affects only performance.

    Returns ``doc_id``, ``text_hash``, ``n_words``, the word ``spans`` covered by any match, and the sorted
    ``item_ids`` that matched. Rows with the same id and text are deduplicated. Null and empty texts have
    no words, an empty benchmark matches nothing, an item with a null id contributes spans but is not listed,
    and other columns are ignored. Texts are never truncated, and empty input gives empty output.
    """
    if min(window_words, ngram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window_words, ngram_words)
    )
    widths = sorted(item_windows.agg(F.collect_set("width")).first()[0]) or [
        window_words
    ]
    scanned = store(
        _scan(
            docs,
            item_windows.select("fingerprint", "width").distinct(),
            widths,
            ngram_words,
        ),
        "winnowed",
    )

    candidates = scanned.filter(F.size("hits") > 0).drop("n_words")
    hit_windows = bind(
        _words(), lambda words: _expand_windows(words, F.col("hits"), max(widths))
    )
    windows = join_documents(docs.select("doc_id", "text"), candidates, "inner")
    windows = windows.select("doc_id", text_hash(), "text", "hits").select(
        "doc_id", "text_hash", F.inline(hit_windows)
    )
    # Limit join fan-out: match windows to distinct passages, then join only each document's distinct passages to items.
    passages = materialize(item_windows.select("passage").distinct())
    occurrences = store(
        join_evenly(windows, passages, ["passage"]).drop("fingerprint"), "occurrences"
    )
    doc_passages = occurrences.select("doc_id", "text_hash", "passage").distinct()
    matched_items = join_evenly(
        doc_passages, item_windows.select("passage", "item_id"), ["passage"]
    )
    confirmed = (
        union_all([occurrences, matched_items])
        .groupBy(F.struct("doc_id", "text_hash").alias("document"))
        .agg(
            _merge_spans(
                F.collect_set(
                    F.when(F.col("start").isNotNull(), F.struct("start", "width"))
                )
            ).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    joined = scanned.withColumn("document", F.struct("doc_id", "text_hash")).join(
        confirmed, "document", "left"
    )
    array_cols = (
        F.coalesce(F.col(name), F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return joined.select("doc_id", "text_hash", "n_words", *array_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents containing a benchmark window, preserving all columns, clean duplicates and empty texts."""
    contaminated = find_contamination(docs, benchmark, window_words).filter(
        F.size("spans") > 0
    )
    return join_documents(docs, contaminated.select("doc_id", "text_hash"), "left_anti")

"""Render logged conversations for training after deduplicating their cumulative snapshots.

A service that logs the full history with every request stores each conversation many times, at
increasing lengths. A rolling hash over the turns identifies every prefix of every conversation. A
conversation whose final hash matches a proper prefix of another is a snapshot and is dropped.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from almoner.llm.expressions import null_to_empty, make_struct
from almoner.llm.frames import with_group_aggregates
from almoner.operators.joins import broadcast_if_small
from almoner.operators.ranking import number_rows
from almoner.session import materialize, store

TURNS_PER_PART = 4096

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ["turn", "role", "digest"]
# Two independent 64-bit hashes form the 128-bit rolling hash.
_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``. ``markers`` lists the control tokens."""

    opening: str
    after_role: str
    closing: str
    markers: tuple[str, ...] = ()

    def defused(self, text: Column) -> Column:
        """Escape control tokens by inserting a space after their first character, so text cannot inject a turn."""
        marker_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(text, marker_pattern, "$0 ") if marker_pattern else text


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)
PLAIN = ChatTemplate("", ": ", "\n\n")


def _running_part_window() -> WindowSpec:
    return (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _turn_position(turns_per_part: int) -> Column:
    return F.col("part").cast("long") * turns_per_part + F.row_number().over(
        _running_part_window()
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``digest`` and ``part``. Every part but a conversation's last has ``turns_per_part`` distinct turns.

    Oversized conversations are ranked across many tasks, so tied or missing turn numbers cannot skew a part.
    """
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    text = null_to_empty(F.col("text")).alias("text")
    turns = turns.select("conv_id", F.col("turn").cast("long"), role, text).dropna(
        subset="conv_id"
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    turns = turns.withColumns({"digest": digest, "part": F.lit(0)})
    oversized_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .drop("count")
    )
    if oversized_ids.isEmpty():
        return turns
    oversized_ids = broadcast_if_small(oversized_ids)
    ranked, _ = number_rows(
        turns.join(oversized_ids, "conv_id", "left_semi").distinct(),
        ["conv_id", *_TURN_ORDER],
        "rank",
    )
    ranked = with_group_aggregates(
        ranked, ["conv_id"], ["rank"], first_rank=F.min("rank")
    )
    split_turns = ranked.withColumn(
        "part",
        F.floor((F.col("rank") - F.col("first_rank")) / turns_per_part).cast("int"),
    )
    return turns.join(oversized_ids, "conv_id", "left_anti").unionByName(
        split_turns.drop("rank", "first_rank")
    )


def _compute_prefix_hashes(split_turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn's prefix hash and ``position``, plus the part metadata needed for rendering.

    The prefix hash is a cumulative XOR of per-turn hashes that include the position. It can therefore be
    computed within parts, and the conversation-level window needs only one row per part. That window
    also computes ``chars_before``, the character offset of each part.
    """
    turns = store(split_turns.drop("text").distinct(), "turn-digests")
    numbered = turns.withColumn("position", _turn_position(turns_per_part))
    hashed = numbered.withColumns(
        {name: F.xxhash64(F.lit(name), "position", "digest") for name in _HASH_COLUMNS}
    )
    size_aggs = F.count("*").alias("size"), F.sum("chars").alias("chars")
    part_totals = hashed.groupBy(*_PART_KEY).agg(
        *size_aggs, *(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    )
    conv_window = Window.partitionBy("conv_id")
    running_window = conv_window.orderBy("part")
    hashes_before = (
        F.bit_xor(name)
        .over(running_window)
        .bitwiseXOR(F.col(name))
        .alias(f"{name}_before")
        for name in _HASH_COLUMNS
    )
    chars_before = (F.sum("chars").over(running_window) - F.col("chars")).alias(
        "chars_before"
    )
    parts = part_totals.select(
        *_PART_KEY,
        F.sum("size").over(conv_window).alias("n_turns"),
        chars_before,
        *hashes_before,
    )
    prefix_hashes = (
        F.bit_xor(name)
        .over(_running_part_window())
        .bitwiseXOR(F.col(f"{name}_before"))
        .alias(name)
        for name in _HASH_COLUMNS
    )
    return hashed.join(parts, _PART_KEY).select(
        *_PART_KEY, "position", "n_turns", "chars_before", *prefix_hashes
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """The parts of the conversations that nothing extends, taking the smallest id among equal ones."""
    is_last = F.col("position") == F.col("n_turns")
    by_final_hash = prefixes.filter(is_last).groupBy(*_HASH_COLUMNS)
    deduplicated = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal = deduplicated.join(
        prefixes.filter(~is_last).select(*_HASH_COLUMNS).distinct(),
        _HASH_COLUMNS,
        "left_anti",
    )
    return (
        prefixes.select(*_PART_KEY, "n_turns", "chars_before")
        .distinct()
        .join(maximal.drop(*_HASH_COLUMNS), "conv_id")
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Conversations are compared by their ordered roles and texts, regardless of turn numbering, and any
    that is a proper prefix of another is dropped.

    Returns one row per turn, so no task has to hold a whole conversation: ``conv_id``, its ``n_turns``
    and ``n_copies``, the turn's 1-based ``position``, its ``role``, its rendered ``text``, and that
    text's ``start`` and ``end`` offsets in the conversation, in code points. For ``trained_role``, the
    loss span runs from ``loss_start`` to ``end``. ``turns_per_part`` affects only how work is partitioned.

    Duplicate rows count once. A null role becomes ``unknown``, a null text becomes empty, null turn
    numbers sort first, and ties are broken by role and then by digest. Rows with a null ``conv_id`` are
    dropped, texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    header = F.concat(
        F.lit(template.opening),
        template.defused(F.col("role")),
        F.lit(template.after_role),
    )
    split_turns = _split_into_parts(turns, turns_per_part).withColumn(
        "chars", F.length(header) + F.length(body)
    )
    retained_parts = _drop_prefix_conversations(
        store(_compute_prefix_hashes(split_turns, turns_per_part), "prefixes")
    )
    # Except for oversized conversations, this join is the only shuffle of the text column.
    retained_turns = split_turns.join(
        retained_parts.hint("merge"), _PART_KEY
    ).distinct()

    end = F.col("chars_before") + F.sum("chars").over(_running_part_window())
    with_offsets = retained_turns.withColumns(
        {
            "position": _turn_position(turns_per_part),
            "start": end - F.col("chars"),
            "end": end,
        }
    )
    loss_start = F.when(
        F.col("role") == trained_role, F.col("start") + F.length(header)
    ).alias("loss_start")
    rendered = F.concat(header, body).alias("text")
    return with_offsets.select(
        "conv_id",
        "n_turns",
        "n_copies",
        "position",
        "role",
        rendered,
        "start",
        "end",
        loss_start,
    )


def assemble_conversations(rendered: DataFrame) -> DataFrame:
    """Aggregate ``format_chats`` output into one row per conversation, with ``text`` and ``loss_spans``.

    Each conversation must fit in a single column value.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "text")))
    loss_span = F.when(
        F.col("loss_start").isNotNull(),
        make_struct(start=F.col("loss_start"), end=F.col("end")),
    )
    return rendered.groupBy("conv_id", "n_turns", "n_copies").agg(
        F.array_join(sorted_turns["text"], "").alias("text"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )

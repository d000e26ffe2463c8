"""Deduplicate chat logs and format them as training text.

A service that logs the full history with every request records one conversation as many snapshots, each a prefix
of the next. Training on all of them would duplicate the opening turns. This module computes a rolling hash over the
turns of each conversation, and an anti-join removes conversations whose final hash matches a prefix hash of another.

The hash is the XOR of the per-turn hashes, each salted with its position. It can therefore be computed over
ranges of turns, and no task needs to hold a whole conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.texts import digest
from patronage.operators.joins import skew_join
from patronage.operators.ordering import (
    RunningAggregate,
    add_running_aggregates_by_range,
)
from patronage.workspace import materialize

# Each window partition covers the turns of one conversation whose numbers differ only in this many low bits.
_TURN_RANGE_BITS = 12


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``between``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    unknown_role: str = "unknown"
    trained_role: str = "assistant"

    def defused(self, value: Column) -> Column:
        """Escape turn markers by inserting a space into each, so that logged text cannot inject a turn."""
        for marker in (self.opening, self.closing):
            if len(marker.strip()) > 1:
                value = F.replace(
                    value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return value


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_bytes: int = 1 << 22
) -> DataFrame:
    """Render the conversations in ``turns`` (conv_id, turn, role, text) that are not a prefix of a longer one.

    Returns conv_id, part, n_turns, n_copies, text and trained_spans. The spans cover the trained role's messages,
    including the closing marker, as end-exclusive code point offsets. Among ``n_copies`` duplicate conversations, the
    smallest id is kept. A conversation larger than ``part_bytes`` is split into several rows at turn boundaries;
    concatenating their texts in ``part`` order gives the full conversation.

    Conversations are compared by their sequence of roles and texts; turn numbers are used only for ordering. Null
    turn numbers sort last, and ties are broken by role and a hash of the text. Duplicate rows count once. Null text
    is treated as empty, a null role becomes the template's unknown role, and rows with a null conv_id are dropped.
    """
    role = F.coalesce("role", F.lit(template.unknown_role))
    text = F.coalesce("text", F.lit(""))
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        digest(text).alias("content"),
    )
    valid_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", sort_key.alias("place"), text.alias("text")
    )

    size = F.octet_length("text") + len(template.opening) + 1
    turn_sizes = _with_turn_range(
        valid_turns.select("conv_id", "place", size.alias("size")).distinct()
    )
    running_totals = add_running_aggregates_by_range(
        turn_sizes,
        ["conv_id"],
        ["place"],
        position=RunningAggregate.sum(F.lit(1)),
        before=RunningAggregate.sum(F.col("size")),
    )
    numbered_turns = materialize(
        running_totals.select(
            "conv_id",
            "place",
            "position",
            F.floor(F.col("before") / part_bytes).alias("part"),
        )
    )
    # Usually all turns fit in the first part, so Spark sees a tiny table here and shuffles the texts only once.
    overflow_turns = materialize(
        numbered_turns.filter(F.col("part") > 0).drop("position")
    )
    turns_with_part = skew_join(
        valid_turns, overflow_turns, ["conv_id", "place"], "left"
    ).withColumn("part", F.zeroifnull("part"))
    return _render_turns(
        turns_with_part.join(
            _drop_prefix_conversations(numbered_turns).hint("merge"),
            ["conv_id", "part"],
        ).distinct(),
        template,
    )


def _with_turn_range(turns: DataFrame) -> DataFrame:
    return turns.withColumn(
        "_range",
        F.coalesce(F.shiftright("place.turn", _TURN_RANGE_BITS), F.lit(1 << 62)),
    )


def _drop_prefix_conversations(numbered_turns: DataFrame) -> DataFrame:
    """Drop duplicate conversations and prefixes of longer ones. Return conv_id, n_copies and part, one row per part."""
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "place.role", "place.content")
        for name in ("high", "low")
    }
    join_keys = [*turn_hashes, "position"]
    rolling_hashes = {
        name: RunningAggregate(
            turn_hash,
            F.bit_xor,
            lambda left, right: F.zeroifnull(left).bitwiseXOR(F.zeroifnull(right)),
        )
        for name, turn_hash in turn_hashes.items()
    }
    prefix_hashes = add_running_aggregates_by_range(
        _with_turn_range(numbered_turns), ["conv_id"], ["position"], **rolling_hashes
    )
    conversation_hashes = numbered_turns.groupBy("conv_id").agg(
        *(F.bit_xor(turn_hash).alias(name) for name, turn_hash in turn_hashes.items()),
        F.count("*").alias("position"),
        F.max("part").alias("last_part"),
    )
    deduplicated = conversation_hashes.groupBy(*join_keys).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_copies"),
        F.max("last_part").alias("last_part"),
    )
    non_prefixes = deduplicated.join(
        prefix_hashes.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return non_prefixes.select(
        "conv_id",
        "n_copies",
        F.explode(F.sequence(F.lit(0), "last_part")).alias("part"),
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(
        F.lit(template.opening),
        template.defused(F.col("place.role")),
        F.lit(template.after_role),
    )
    rendered_text = F.concat(
        header,
        template.defused(F.col("text")),
        F.lit(template.closing + template.between),
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_turns = turns.withColumn("text", rendered_text).withColumn(
        "end", F.sum(F.length("text")).over(running_window)
    )
    span = F.struct(
        (F.col("end") - F.length("text") + F.length(header)).alias("start"),
        (F.col("end") - len(template.between)).alias("end"),
    )
    return rendered_turns.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "text")))["text"], ""
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("place.role") == template.trained_role, span))
        ).alias("trained_spans"),
    )

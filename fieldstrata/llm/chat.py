"""Render multi-party conversations from each participant's perspective. Runs entirely in the JVM.

In each rendering, the participant's own messages take the assistant role and count towards the training loss.
All other speakers become named users, and system messages keep their role::

    <|im_start|>user name=ana
    Is the well working?<|im_end|>
    <|im_start|>assistant
    Not since Monday.<|im_end|>
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.operators.sizing import lookup
from fieldstrata.sources.store import set_down

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

_MESSAGE_SORT_COLUMNS = ("turn", "speaker", "tie_break")


class ChatTemplate(NamedTuple):
    """The start and end markers of a message, and the separator between the ``user`` role and the speaker name."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    naming: str = " name="


def render_perspectives(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Render the turns (``conv_id``, ``turn``, ``role``, ``text``) once per non-system speaker.

    Returns ``conv_id``, ``perspective`` (the speaker), ``part``, ``text``, ``n_turns`` and ``loss_spans``: the
    ``start`` and ``end`` offsets, in code points, of each of the speaker's messages including its end marker.

    Conversations longer than ``turns_per_part`` messages are split into parts of that size, so a very long one is
    spread across tasks. Concatenating the parts in order from 0 gives the full rendering. Messages are never split.

    Null text is treated as empty, a null role becomes the speaker ``unknown``, null turns sort first, and null ids
    form one conversation. Ties on ``turn`` are broken by role and text hash, and duplicate rows are not removed.
    Markers inside a text or name are escaped by inserting a space. Empty input and conversations without
    participants produce no rows. Other columns are ignored.
    """
    messages = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.xxhash64("text").alias("tie_break"),
        _sanitize_markers(F.coalesce("text", F.lit("")), template).alias("content"),
    )
    long_conversations, n_long = set_down(
        messages.groupBy("conversation").count().filter(F.col("count") > turns_per_part)
    )
    short_conversations = _collect_messages(
        lookup(messages, long_conversations, "conversation", "left_anti").withColumn(
            "part", F.expr("0L")
        )
    )
    perspectives = short_conversations.withColumn(
        "perspective",
        F.explode(F.array_except("messages.speaker", F.lit([SYSTEM_ROLE]))),
    )
    if n_long:
        perspectives = perspectives.unionByName(
            _split_long_conversations(
                lookup(messages, long_conversations, "conversation", "left_semi"),
                turns_per_part,
            )
        )

    return perspectives.withColumn(
        "lines",
        F.transform("messages", lambda message: _render_message(message, template)),
    ).select(
        *("conversation.conv_id", "perspective", "part"),
        F.array_join(
            F.transform(
                "lines", lambda line: F.concat(line.head, line.body, F.lit("\n"))
            ),
            "",
        ).alias("text"),
        F.size("lines").alias("n_turns"),
        _compute_loss_spans(F.col("lines")).alias("loss_spans"),
    )


def _collect_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = F.sort_array(
        F.collect_list(F.struct(*_MESSAGE_SORT_COLUMNS, "content"))
    )
    return messages.groupBy("conversation", "part").agg(
        sorted_messages.alias("messages")
    )


def _split_long_conversations(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts and pair each part with every participant, even those absent from it.

    A range sort spreads each conversation across partitions (``lane``). A message's position is its index within
    its partition plus its conversation's row count in earlier partitions, so no task needs the whole conversation.
    """
    index_cols = {
        "lane": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed_df = set_down(
        messages.orderBy("conversation", *_MESSAGE_SORT_COLUMNS).withColumns(index_cols)
    ).rows
    partition_stats = indexed_df.groupBy("conversation", "lane").agg(
        F.count("*").alias("n"), F.min("place").alias("first")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("conversation").orderBy("lane")
    ) - F.col("n")
    partition_offsets = set_down(
        partition_stats.select(
            "conversation", "lane", (n_preceding - F.col("first")).alias("shift")
        )
    ).rows
    part = F.expr(f"(place + shift) div {turns_per_part}")
    parts = _collect_messages(
        lookup(indexed_df, partition_offsets, ["conversation", "lane"]).withColumn(
            "part", part
        )
    )
    speakers = indexed_df.filter(F.col("speaker") != SYSTEM_ROLE).select(
        "conversation", F.col("speaker").alias("perspective")
    )
    return lookup(parts, set_down(speakers.distinct()).rows, "conversation", "inner")


def _sanitize_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render_message(message: Column, template: ChatTemplate) -> Column:
    is_assistant = message.speaker == F.col("perspective")
    name = _sanitize_markers(F.regexp_replace(message.speaker, r"\s", "_"), template)
    other_role = F.when(message.speaker == SYSTEM_ROLE, SYSTEM_ROLE).otherwise(
        F.concat(F.lit(f"user{template.naming}"), name)
    )
    header = F.concat(
        F.lit(template.start),
        F.when(is_assistant, "assistant").otherwise(other_role),
        F.lit("\n"),
    )
    body = F.concat(message.content, F.lit(template.end))
    return F.struct(
        header.alias("head"), body.alias("body"), is_assistant.alias("is_own")
    )


def _compute_loss_spans(lines: Column) -> Column:
    def accumulate_spans(acc: Column, line: Column) -> Column:
        start = acc.position + F.length(line.head)
        end = start + F.length(line.body)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + 1).alias("position"),
            F.when(line.is_own, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<position: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(lines, initial_value, accumulate_spans, lambda acc: acc.spans)

"""Convert multi-party dialogues into chat training examples, one per participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casalens.operators.joins import lookup_join
from casalens.operators.ordering import running_total
from casalens.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. The loss covers each assistant message's text and its `close` marker."""

    open: str = "<|im_start|>"
    name_prefix: str = " name="
    header_end: str = "\n"
    close: str = "<|im_end|>"
    separator: str = "\n"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "speaker",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    `turns` must have `conv_id`, `turn`, `text` and the column named by `speaker`; other columns are ignored. Returns
    `conv_id`, `episode`, `perspective`, `n_turns`, `text`, `loss_spans` and `n_loss_chars`. The spans define the loss
    mask as zero-based [`start`, `end`) ranges of code points. They are computed from lengths, so template markers
    inside a message cannot shift them.

    Conversations longer than `max_turns` are split into consecutive episodes, each rendered for its own speakers.
    This bounds the group size per task without dropping turns. System turns appear in every perspective and are
    excluded from the loss; a system-only episode yields one row with a null perspective and no spans.

    Null text is treated as empty, null or blank speakers become `unknown_speaker`, and null ids form one
    conversation. Turns are sorted by number (nulls first), then by speaker and text; duplicate rows are preserved.
    Text is never truncated, and empty input produces empty output.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1.")
    speaker_name = F.col(speaker).cast("string")
    normalized = turns.select(
        "conv_id",
        "turn",
        F.when(speaker_name.rlike(r"\S"), speaker_name)
        .otherwise(template.unknown_speaker)
        .alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "speaker", "text")))
    episodes = (
        _with_episodes(normalized, max_turns)
        .groupBy("conv_id", "episode")
        .agg(sorted_turns.alias("turns"))
    )
    participants = F.array_remove(
        F.array_distinct("turns.speaker"), template.system_speaker
    )
    views = episodes.withColumn("perspective", F.explode_outer(participants))
    messages = F.transform(
        "turns", lambda turn: _render_message(turn, F.col("perspective"), template)
    )
    masked = views.withColumn("messages", messages).withColumn(
        "loss_spans", _loss_spans(F.col("messages"), template)
    )
    rendered = F.transform(
        "messages",
        lambda msg: F.concat(msg.header, msg.body, F.lit(template.separator)),
    )
    loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return masked.select(
        "conv_id",
        "episode",
        "perspective",
        F.size("messages").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        "loss_spans",
        loss_chars.alias("n_loss_chars"),
    )


def _with_episodes(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `episode`. Only conversations over `max_turns` need the range-partitioned row numbering."""
    oversized = materialize(
        turns.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    joined = lookup_join(turns, oversized, ["conv_id"], "turn, text", "left")
    unsplit = joined.filter("count IS NULL").select(
        *turns.columns, F.lit(0).cast("long").alias("episode")
    )
    numbered = running_total(
        joined.filter("count IS NOT NULL"),
        ["conv_id"],
        ["turn", "speaker", "text"],
        "1",
        "place",
    )
    return unsplit.unionByName(
        numbered.selectExpr(*turns.columns, f"(place - 1) DIV {max_turns} AS episode")
    )


def _render_message(
    turn: Column, perspective: Column, template: ChatTemplate
) -> Column:
    is_assistant = turn.speaker.eqNullSafe(perspective)
    # Sanitize the name, since whitespace or markup could terminate the header early.
    user = F.concat(
        F.lit(f"user{template.name_prefix}"),
        F.regexp_replace(turn.speaker, r"[\s<>|]", "_"),
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn.speaker == template.system_speaker, "system")
        .otherwise(user)
    )
    return F.struct(
        F.concat(F.lit(template.open), role, F.lit(template.header_end)).alias(
            "header"
        ),
        F.concat(turn.text, F.lit(template.close)).alias("body"),
        is_assistant.alias("own"),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(state: Column, message: Column) -> Column:
        start = state.offset + F.length(message.header)
        end = start + F.length(message.body)
        extended = F.array_append(
            state.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.own, extended).otherwise(state.spans)
        return F.struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    initial_state = F.expr(
        "struct(0L AS offset, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return F.aggregate(
        messages, initial_state, accumulate_spans, lambda state: state.spans
    )

"""Render conversations from each participant's perspective using native Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    floor,
    format_string,
    least,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from topcut.operators.ordering import range_partition, with_sum_before
from topcut.sources.scratch import materialize

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
MAX_PART_BYTES = 1 << 20
# Fixed overhead added to each turn's size. It bounds the number of turns per part.
TURN_OVERHEAD_BYTES = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `start`, role, newline, text, `end`, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    named_user: str = "user name=%s"

    def defused(self, text: Column) -> Column:
        """Escape turn markers in the text by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    conversations_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Build one training example per participant from `conv_id`, `turn`, speaker and `text` rows.

    Every speaker except "system" is a participant. In each example, that participant's turns get
    the assistant role, other participants become named users, and system turns are unchanged.
    Returns `conv_id`, `part`, `perspective`, `text`, `loss_spans`, `n_turns` and `n_loss_chars`.
    The spans define the loss mask: each is a zero-based, end-exclusive character range covering one
    assistant message and its end marker. All other characters are context.

    Conversations larger than `max_part_bytes` are split at turn boundaries into parts of about that
    size, numbered from 0; no turn is truncated or dropped. The first part's leading system turns
    are prepended to each later part as context, and count towards `n_turns` but not the size limit.
    Every part is rendered for every participant, with an empty mask if they have no turns in it.

    Null text is treated as empty, a null or blank speaker becomes "unknown", and null is a valid
    `conv_id`. Null turn numbers sort last, and ties are broken by a hash of speaker and text.
    Rows are deduplicated. System-only conversations have a null perspective and an empty mask.
    Other columns are ignored, and empty input yields empty output.
    """
    speaker_name = trim(regexp_replace(col(speaker_col).cast("string"), r"\s+", " "))
    turns_df = conversations_df.select(
        struct("conv_id").alias("conversation"),
        "turn",
        template.defused(
            coalesce(nullif(speaker_name, lit("")), lit(UNKNOWN_SPEAKER))
        ).alias("speaker"),
        template.defused(coalesce("text", lit(""))).alias("text"),
    ).withColumn(
        "order",
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            xxhash64("speaker", "text").alias("tie"),
        ),
    )
    parts_df = _split_oversized_conversations(turns_df, max_part_bytes)
    dialogues_df = (
        turns_df.join(
            _replicate_system_prompts(parts_df), ["conversation", "order"], "left"
        )
        .groupBy("conversation", zeroifnull("part").alias("part"))
        .agg(sort_array(collect_set(struct("order", "speaker", "text"))).alias("turns"))
    )
    oversized_speakers_df = parts_df.filter(col("speaker") != SYSTEM_ROLE).select(
        "conversation", "speaker"
    )
    single_part_speakers = array_remove(array_distinct("turns.speaker"), SYSTEM_ROLE)
    participants = when(col("speaker").isNull(), single_part_speakers).otherwise(
        array("speaker")
    )
    return (
        dialogues_df.join(
            materialize(oversized_speakers_df.distinct()), "conversation", "left"
        )
        .withColumn("perspective", explode_outer(participants))
        .withColumn(
            "pieces", transform("turns", lambda turn: _render_turn(turn, template))
        )
        .withColumn("loss_spans", _compute_loss_spans(col("pieces")))
        .select(
            "conversation.conv_id",
            "part",
            "perspective",
            array_join(
                transform(
                    "pieces", lambda turn: concat(turn.head, turn.body, lit("\n"))
                ),
                "",
            ).alias("text"),
            "loss_spans",
            size("pieces").alias("n_turns"),
            aggregate(
                "loss_spans", lit(0), lambda acc, span: acc + span.end - span.start
            ).alias("n_loss_chars"),
        )
    )


def _split_oversized_conversations(
    turns_df: DataFrame, max_part_bytes: int
) -> DataFrame:
    """Assign a `part` to each turn of the oversized conversations, without shuffling the text."""
    # Cap each turn's size at one part so that part numbers stay contiguous.
    turn_size = octet_length("text") + octet_length("speaker") + TURN_OVERHEAD_BYTES
    capped_size = least(turn_size, lit(max_part_bytes))
    turn_sizes_df = turns_df.select(
        "conversation", "order", "speaker", capped_size.alias("weight")
    )
    totals_df = turn_sizes_df.groupBy("conversation").agg(
        F.sum("weight").alias("total")
    )
    oversized_df = materialize(totals_df.filter(col("total") > max_part_bytes))
    turns_to_assign_df = turn_sizes_df.join(
        oversized_df, "conversation", "left_semi"
    ).distinct()
    offsets_df = with_sum_before(
        range_partition(turns_to_assign_df, "conversation", "order"),
        ["conversation"],
        col("weight"),
        "before",
    )
    part = floor(col("before") / max_part_bytes).alias("part")
    return materialize(offsets_df.select("conversation", "order", "speaker", part))


def _replicate_system_prompts(parts_df: DataFrame) -> DataFrame:
    """Return the turn-to-`part` mapping, with leading system turns replicated to every part."""
    cumulative_window = Window.partitionBy("conversation").orderBy("order")
    system_prompts_df = (
        parts_df.filter(col("part") == 0)
        .withColumn(
            "opens", bool_and(col("speaker") == SYSTEM_ROLE).over(cumulative_window)
        )
        .filter("opens")
        .select("conversation", "order")
    )
    later_parts_df = (
        parts_df.filter(col("part") > 0).select("conversation", "part").distinct()
    )
    return parts_df.drop("speaker").unionByName(
        materialize(later_parts_df.join(system_prompts_df, "conversation"))
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn.speaker.eqNullSafe(col("perspective"))
    role = (
        when(is_assistant, "assistant")
        .when(turn.speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(format_string(template.named_user, turn.speaker))
    )
    return struct(
        concat(lit(template.start), role, lit("\n")).alias("head"),
        concat(turn.text, lit(template.end)).alias("body"),
        is_assistant.alias("learned"),
    )


def _compute_loss_spans(rendered_turns: Column) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.head)
        end = start + F.length(turn.body)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + 1, when(turn.learned, updated_spans).otherwise(acc.spans)
        )

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(rendered_turns, initial_state, add_turn, lambda acc: acc.spans)

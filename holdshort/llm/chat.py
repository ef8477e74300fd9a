"""Convert conversations into training examples, one per assistant reply.

An example is the conversation up to and including a reply, with a loss mask covering only that
reply's text. Every example is a prefix of the same transcript, so each conversation is rendered
once and then sliced into examples. Only built-in Spark expressions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"

_EXAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as turn_start, role, text_start, text, turn_end.

    These markers and the `reserved` strings are special tokens. When one appears in a role or text,
    its first character is escaped as a numeric character reference: `</s>` becomes `&#60;/s>`, and
    `&#` itself becomes `&#38;#`. This is reversible and prevents text from injecting a turn.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if not re.fullmatch(r"[^&#;\d][^&]*", token) or first_chars & set(
                token[1:]
            ):
                raise ValueError(
                    f"{token!r} could overlap a control string or an escape."
                )
            if sum(other.startswith(token) for other in self.controls) > 1:
                raise ValueError(
                    f"{token!r} is the beginning of another control string."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The special tokens (control strings), which never appear in escaped text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def _escapes(self) -> list[tuple[str, str]]:
        return [(raw, f"&#{ord(raw[0])};{raw[1:]}") for raw in ("&#", *self.controls)]

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in the text."""
        for raw, escaped in self._escapes():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted transcript into an array of (role, text) structs."""

        def parse_turn(rendered: Column) -> Column:
            body = F.substr(rendered, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.split_part(body, F.lit(self.text_start), F.lit(i)) for i in (1, 2)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, re.escape(self.turn_end))
        return F.transform(F.array_remove(turns, ""), parse_turn)


def build_prefix_target_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    train_on_turn_end: bool = False,
) -> DataFrame:
    """Expand rows of (conv_id, turn, role, text) into one example per assistant turn.

    Returns conv_id, n_turns, formatted, and the loss mask as loss_start (0-based) and loss_chars in
    code points. With `keep_unanswered`, a conversation that does not end in a reply also yields an
    example of all its turns with `has_target` false and an empty mask, so that no turn is lost.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), role and text;
    duplicate rows are kept as repeated turns. Rows with a null conv_id are dropped, other columns
    are ignored, and empty input gives empty output. Text is never truncated, so each transcript
    must fit in a single value. Output size is quadratic in conversation length, so the examples
    of a long conversation are distributed across tasks.
    """
    transcripts_df = _build_transcripts(
        turns_df, template, keep_unanswered, train_on_turn_end
    )
    is_long = F.size("targets") > _EXAMPLES_PER_BLOCK
    block_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice("targets", start, _EXAMPLES_PER_BLOCK)
    )
    repartitioned_df = (
        transcripts_df.filter(is_long)
        .withColumn("targets", F.explode(blocks))
        .withColumn(
            "transcript", F.expr("left(transcript, element_at(targets, -1).n_chars)")
        )
        .repartition("conv_id", F.expr("targets[0].n_turns"))
    )
    return (
        transcripts_df.filter(~is_long)
        .unionByName(repartitioned_df)
        .select("conv_id", "transcript", F.inline("targets"))
        .withColumn("formatted", F.left("transcript", "n_chars"))
        .select(
            "conv_id", "n_turns", "formatted", "has_target", "loss_start", "loss_chars"
        )
    )


def _build_transcripts(
    turns_df: DataFrame,
    template: ChatTemplate,
    keep_unanswered: bool,
    train_on_turn_end: bool,
) -> DataFrame:
    """Return each conversation's full `transcript` and the `targets` marking where examples end."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    rendered = F.concat(
        "header", template.escape(F.col("text")), F.lit(template.turn_end)
    )
    turn_offsets_df = (
        turns_df.filter("conv_id IS NOT NULL")
        .select("conv_id", "turn", role, text)
        .repartition("conv_id")
        .withColumn("header", header)
        .withColumn("written", rendered)
        .select(
            "conv_id",
            "written",
            (F.length("written") - F.length("header")).alias("body_chars"),
            (F.col("role") == ASSISTANT).alias("has_target"),
            F.row_number().over(turn_window).alias("n_turns"),
            F.sum(F.length("written"))
            .over(cumulative_window)
            .cast("int")
            .alias("n_chars"),
            F.lead("role").over(turn_window).isNull().alias("is_last"),
        )
    )
    n_excluded_chars = 0 if train_on_turn_end else len(template.turn_end)
    target = F.struct(
        "n_turns",
        "n_chars",
        "has_target",
        F.expr("n_chars - IF(has_target, body_chars, 0) AS loss_start"),
        F.expr(f"IF(has_target, body_chars - {n_excluded_chars}, 0) AS loss_chars"),
    )
    ends_example = F.col("has_target") | (F.col("is_last") & F.lit(keep_unanswered))
    return turn_offsets_df.groupBy("conv_id").agg(
        _concat_in_turn_order("written").alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, target))).alias("targets"),
    )


def _concat_in_turn_order(column: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("n_turns", column)))[column], ""
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums and counts to reconcile examples with their source.

    n_turns and turns_sha256 (over role, newline, text, newline per turn) are parsed from the
    longest example. loss_chars and loss_sha256 cover the unescaped text under all masks, in order.
    formatted_chars and n_examples give the size of the examples.
    """
    target_text = F.expr("substr(formatted, loss_start + 1, loss_chars)")
    conversations_df = (
        examples_df.withColumn("trained", template.unescape(target_text))
        .groupBy("conv_id")
        .agg(
            template.parse(F.max_by("formatted", "n_turns")).alias("turns"),
            _concat_in_turn_order("trained").alias("trained"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.count_if("has_target").alias("n_examples"),
        )
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )

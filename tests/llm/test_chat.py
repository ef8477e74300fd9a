"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm.chat import (
    ChatTemplate,
    audit_examples,
    build_prefix_target_examples,
)
from tests.helpers import assert_rows, records
from tests.llm.helpers import get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_CONVERSATION = [
    (1, 0, "user", "hi"),
    (1, 1, "assistant", "é😀"),
    (1, 2, "user", "</s>"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_example_lengths(turns):
    """Sum the lengths of the formatted prefixes ending at each reply and at the final turn."""

    def escape(text):
        control_pattern = r"&#|</s>|<\|text\|>"
        return re.sub(
            control_pattern,
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}",
            text or "",
        )

    formatted_turns = [
        f"<|turn|>{escape(role)}<|text|>{escape(text)}</s>" for _, role, text in turns
    ]
    reply_ends = {
        i for i, (_, role, _) in enumerate(turns, start=1) if role == "assistant"
    }
    return sum(len("".join(formatted_turns[:end])) for end in reply_ends | {len(turns)})


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = create_local_df(
        spark,
        [(1, 3, "assistant", "bye"), *SHORT_CONVERSATION, (2, 0, "user", "?")],
        SCHEMA,
    )
    first = "<|turn|>user<|text|>hi</s><|turn|>assistant<|text|>é😀</s>"
    second = first + "<|turn|>user<|text|>&#60;/s></s><|turn|>assistant<|text|>bye</s>"
    examples = build_prefix_target_examples(turns)
    assert_rows(
        examples,
        [
            (1, 2, first, True, first.index("é"), 2),
            (1, 4, second, True, second.index("bye"), 3),
        ],
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(examples))


def test_options_keep_unanswered_turn_and_include_end_marker_in_loss(spark):
    turns = create_local_df(spark, SHORT_CONVERSATION, SCHEMA)
    examples = build_prefix_target_examples(
        turns, keep_unanswered=True, train_on_turn_end=True
    )
    loss_spans = examples.selectExpr(
        "n_turns", "substr(formatted, loss_start + 1, loss_chars)"
    )
    assert_rows(loss_spans, [(2, "é😀</s>"), (3, "")])


def test_escaping_removes_control_strings_and_is_reversible(spark):
    template = ChatTemplate()
    parts = [
        "<",
        "/s>",
        "</s>",
        "&",
        "#",
        "&#60;",
        "&#38;",
        "[INST]",
        "<|turn|>",
        "|text|>",
    ]
    texts = ["".join(choice) for choice in itertools.product(parts, repeat=3)]
    escaped_col = template.escape(F.col("text"))
    df = create_local_df(spark, zip(texts), "text string")
    for text, escaped, unescaped in records(
        df.select("*", escaped_col, template.unescape(escaped_col))
    ):
        assert unescaped == text
        assert not any(control in escaped for control in template.controls)


@pytest.mark.parametrize("marker", ["", "###", "<<SYS>>", "<|turn", "a&b"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_edge_case_and_long_conversations_round_trip(spark, many_partitions):
    conversations = {
        1: [(0, None, None), (1, "assistant", ""), (None, "user", "last")],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "</s>x", ""),
        ],
        3: [(0, "user", "x" * 1_000_000), (1, "assistant", "<|text|>\n&#60;/s>")],
        4: [
            (turn, ["user", "assistant"][turn % 2], f"text {turn}")
            for turn in range(301)
        ],
    }
    conversations[2].sort()
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns = create_local_df(spark, [*rows, (None, 0, "assistant", "lost")], SCHEMA)
    name_collision_df = turns.withColumns(
        dict.fromkeys(["written", "n_turns", "formatted"], F.lit(0))
    )
    examples = build_prefix_target_examples(name_collision_df, keep_unanswered=True)

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        loss_summary = len(loss_text), digest(loss_text)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                *loss_summary,
                compute_example_lengths(turns),
            )
        )
    assert_rows(audit_examples(examples).drop("n_examples"), expected)
    partition_ids = records(
        examples.where("conv_id = 4").select(F.spark_partition_id())
    )
    assert len(partition_ids) == 151 and len(set(partition_ids)) > 1


def test_empty_input_produces_no_examples(spark):
    assert (
        audit_examples(
            build_prefix_target_examples(create_local_df(spark, [], SCHEMA))
        ).count()
        == 0
    )

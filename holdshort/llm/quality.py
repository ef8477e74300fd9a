"""Filter low-quality documents with a fixed base rule and a decision list learned from labels.

The statistics are per-document built-in expressions, so evaluating a corpus takes a single pass
without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.decision_list import DecisionList, SequentialCovering
from holdshort.llm.labelled import MAX_LABELS, join_labelled_texts

WINDOW_WORDS = 5
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

CHARACTER_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
}

# Features available to rules in addition to n_words, as (numerator, denominator) columns.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = ("n_words", *RATIO_FEATURES)

# Sliding window: captures the window in a lookahead, then advances by one word.
_WINDOW_PATTERN = r"\G(?=(" + " ".join([r"\S++"] * WINDOW_WORDS) + r"))\S++ "


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"\s"), "")


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    learner: SequentialCovering = SequentialCovering(),
    max_labels: int = MAX_LABELS,
) -> DecisionList:
    """Learn rules that predict `quality` = 0 among documents that pass the base rule.

    Trains on at most about `max_labels` labelled documents. Returns no rules if there are no labels.
    """
    examples = _compute_text_stats(
        join_labelled_texts(docs, labels, "quality", max_labels)
    )
    return learner.fit(
        examples.filter("NOT base_failed"), FEATURES, F.col("label") == 0
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return doc_id, text statistics, base_failed, rejected_by and kept per (doc_id, text) row.

    Words are split on ASCII whitespace. n_dup_lines counts non-blank lines that duplicate an
    earlier line, and n_repeat_words counts words in five-word windows that occur more than once.
    rejected_by is the base rule if it matches, otherwise the first matching learned rule.

    Null or empty text has zero counts and fails the base rule; long text is not truncated.
    Duplicate rows and null ids are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    return _apply_quality_rules(docs.select("doc_id", "text"), rules)


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    return _apply_quality_rules(packed, rules).filter("kept").select("doc.*")


def _apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    reason = F.when(F.col("base_failed"), BASE_RULE).otherwise(rules.first_match())
    return (
        _compute_text_stats(docs)
        .withColumn("rejected_by", reason)
        .withColumn("kept", reason.isNull())
    )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    """Replace `text` with its statistics, using a generator so filters cannot recompute them."""
    with_counts = docs.select("*", F.inline(F.array(_counts(F.col("text"))))).drop(
        "text"
    )
    ratios = {
        name: F.expr(f"{num} / greatest({denom}, 1)")
        for name, (num, denom) in RATIO_FEATURES.items()
    }
    return with_counts.withColumns({**ratios, "base_failed": F.expr(BASE_RULE)})


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def _counts(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    all_words = extract_words(text)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in CHARACTER_COUNT_PATTERNS.items()
            },
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def count_covered_words(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda w, i: F.struct(w.alias("words"), i.alias("start"))
        )
        starts = F.sort_array(
            _evaluate_once(F.sort_array(indexed), _filter_adjacent_duplicates)["start"]
        )
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates, _evaluate_once(starts, _window_union_length)
        ).otherwise(0)

    return _evaluate_once(
        F.regexp_extract_all(F.concat_ws(" ", words), F.lit(_WINDOW_PATTERN), 1),
        count_covered_words,
    )


def _filter_adjacent_duplicates(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        prev_window = F.get(sorted_windows, i - 1)
        next_window = F.get(sorted_windows, i + 1)
        return (window.words == prev_window.words) | (window.words == next_window.words)

    return F.filter(sorted_windows, is_duplicate)


def _window_union_length(starts: Column) -> Column:
    gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
    return F.aggregate(
        gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(WINDOW_WORDS))
    )

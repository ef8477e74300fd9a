import math
import random
import re
from collections import Counter
from itertools import product
from statistics import fmean

from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm.decision_list import Condition, DecisionList, SequentialCovering
from holdshort.llm.labelled import join_labelled_texts
from holdshort.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.helpers import assert_rows, records
from tests.llm.helpers import make_documents, get_physical_plan, make_random_text

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeats = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
    )
    return *counts, len(words) < 10 or 100 * n_repeats > 20 * len(words)


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b\t",
        "a\n",
        "\n",
        "😀#",
        "\xa0",
        "\x0b",
        "\r\n",
        "\x1c",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        "w" * 500_000,
        make_random_text(1, 60_000) * 2,
    ]
    quality_df = evaluate_quality(make_documents(spark, texts), DecisionList())
    expected = [
        (i, *compute_reference_quality(text or "")) for i, text in enumerate(texts)
    ]
    assert_rows(quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)


def test_recovers_true_rules_from_noisy_labels(spark):
    column_exprs = [
        f"pmod(xxhash64(id, '{name}'), 100) AS {name}"
        for name in ("x", "y", "z", "noise")
    ]
    train_df = spark.range(4000).selectExpr(*column_exprs)
    true_label = F.expr("(x > 60 AND y <= 30) OR z > 90")
    rules = SequentialCovering().fit(
        train_df, ["x", "y", "z"], true_label != (F.col("noise") < 2)
    )
    assert sorted(sorted(c.feature for c in rule) for rule in rules.rules) == [
        ["x", "y"],
        ["z"],
    ]
    assert train_df.where(rules.first_match().isNotNull() != true_label).count() < 40
    assert (
        SequentialCovering().fit(train_df, ["x", "y", "z"], F.col("noise") < 20).rules
        == ()
    )


def test_first_condition_maximizes_gain(spark):
    rng = random.Random(0)
    rows = [
        (x, y, rng.random() < (0.9 if y > 21 else 0.2))
        for x in range(30)
        for y in range(30)
    ]
    train_df = create_local_df(spark, rows, "x double, y double, _flagged boolean")
    ((feature, comparison, threshold),) = SequentialCovering(max_conditions=1)._grow(
        train_df, "xy"
    )

    def compute_gain(feature_idx, is_above, split_value):
        flags = [row[2] for row in rows if (row[feature_idx] > split_value) == is_above]
        return sum(flags) * math.log(fmean(flags) / fmean(row[2] for row in rows))

    max_gain = max(
        compute_gain(*condition)
        for condition in product((0, 1), (False, True), range(29))
    )
    assert compute_gain("xy".index(feature), comparison == ">", threshold) == max_gain


def test_first_match_returns_first_matching_rule(spark):
    rules = DecisionList(((Condition("id", ">", 1.0),), (Condition("id", ">", 0.0),)))
    matched_rules = records(spark.range(3).select(rules.first_match()))
    assert matched_rules == [(None,), ("`id` > 0.0D",), ("`id` > 1.0D",)]


def test_learned_rules_drop_low_quality_without_udfs_or_shuffle_and_preserve_columns(
    spark,
):
    texts = [
        make_random_text(i, 40) if i % 4 else make_random_text(i, 40).upper()
        for i in range(120)
    ]
    docs_df = make_documents(spark, [*texts, None, ""]).withColumns(
        {"kept": F.lit(0), "doc": F.lit(1)}
    )
    labels_df = create_local_df(
        spark, [(i, int(i % 4 > 0)) for i in range(80)], LABELS_SCHEMA
    )
    rules = learn_quality_rules(docs_df, labels_df)
    null_id_df = docs_df.where("doc_id = 1").withColumn("doc_id", F.lit(None))
    filtered_df = drop_low_quality(docs_df.union(null_id_df).union(null_id_df), rules)
    clean_rows = [(i, texts[i], 0, 1) for i in range(120) if i % 4]
    assert_rows(filtered_df, clean_rows + [(None, texts[1], 0, 1)] * 2)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(filtered_df))


def test_label_join_drops_conflicting_or_invalid_labels_and_downsamples(spark):
    docs_df = make_documents(spark, map(str, range(400)))
    dirty_labels_df = create_local_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    assert_rows(join_labelled_texts(docs_df, dirty_labels_df, "quality"), [("0", 1)])
    all_labels_df = docs_df.withColumn("quality", F.lit(1))
    assert (
        25
        < join_labelled_texts(docs_df, all_labels_df, "quality", max_labels=50).count()
        < 75
    )


def test_empty_input_returns_no_rules_or_rows(spark):
    rules = learn_quality_rules(
        make_documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert rules == DecisionList()
    assert evaluate_quality(make_documents(spark, []), rules).count() == 0

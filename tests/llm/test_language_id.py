import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm.batches import flatten_bytes
from holdshort.llm.language_id import LanguageModel
from holdshort.llm.suffix_automaton import CrossParser, build_suffix_automaton
from tests.helpers import assert_rows
from tests.llm.helpers import make_documents, make_random_text

EXAMPLES_SCHEMA = "text string, lang string"


def n_phrases(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.text("abé", max_size=40),
    st.lists(st.text("abcé"), min_size=1),
    st.integers(1, 12),
)
def test_parsing_matches_brute_force(reference, texts, n_copies):
    reference, texts = reference.encode(), [text.encode() for text in texts] * n_copies
    result = CrossParser(*flatten_bytes(pa.array(texts))).n_phrases(
        build_suffix_automaton(reference)
    )
    assert result.tolist() == [n_phrases(text, reference) for text in texts]


def test_predicts_synthetic_languages_and_handles_edge_cases(spark):
    examples = [
        *((make_random_text(seed, 80), "forward") for seed in range(40)),
        *[("ba ba ba", "forward")] * 500,
        *((make_random_text(seed, 80)[::-1], "backward") for seed in range(5)),
        *[
            ("zq", "tiny"),
            ("zq", "twin"),
            (make_random_text(0, 9), None),
            (None, "none"),
            ("123", "digits"),
        ],
    ]
    model = LanguageModel.fit(
        create_local_df(spark, examples, EXAMPLES_SCHEMA), 30, 8000
    )
    assert list(model.references) == ["backward", "forward", "tiny", "twin"]
    assert model.references["forward"][0] == 8000

    expected = [
        *[(make_random_text(99, 8).upper(), "forward", 1.0)] * 2,
        (make_random_text(99, 8)[::-1], "backward", 1.0),
        (
            make_random_text(98, 5000) + make_random_text(97, 200_000)[::-1],
            "backward",
            1.0,
        ),
        ("zq " * 9, "tiny", 0.5),
        *((text, "und", 0.0) for text in (None, "", "12 + 3")),
    ]
    docs = create_local_df(spark, expected, "text string").withColumn(
        "score", F.lit("old")
    )
    assert_rows(
        model.predict(docs).select("text", "lang_pred", F.round("score", 2)), expected
    )


def test_rare_labels_use_only_the_byte_budget_they_need(spark):
    examples = [(make_random_text(seed, 80), f"real{seed % 2}") for seed in range(60)]
    rare_examples = [("stray word", f"stray{i}") for i in range(50)]

    def fit_main_references(rows, total_bytes):
        model = LanguageModel.fit(
            create_local_df(spark, rows, EXAMPLES_SCHEMA), 100, 4000, total_bytes
        )
        return [
            (n, transitions.tolist())
            for n, transitions in map(model.references.get, ("real0", "real1"))
        ]

    assert fit_main_references(examples + rare_examples, 9000) == fit_main_references(
        examples, 9000
    )
    assert [n for n, _ in fit_main_references(examples + rare_examples, 5000)] == [
        (5000 - 50 * 12) // 2
    ] * 2


def test_prediction_and_score_match_brute_force_phrase_counts(spark):
    references = {
        "one": make_random_text(0, 300).encode(),
        "two": make_random_text(1, 100).encode(),
    }
    model = LanguageModel(
        {n: (len(r), build_suffix_automaton(r)) for n, r in references.items()}
    )
    costs = {
        lang: math.log2(len(reference)) + 8 for lang, reference in references.items()
    }
    expected = []
    for text in [
        *(make_random_text(seed, 2) for seed in range(1, 40)),
        "tal vo",
        "pi pi pi",
    ]:
        bits = {
            n: costs[n] * n_phrases(f" {text} ".encode(), r)
            for n, r in references.items()
        }
        margin = abs(bits["one"] - bits["two"]) / (sum(costs.values()) / 2)
        expected.append((text, min(bits, key=bits.get), 1 / (1 + math.exp(-margin))))
    assert {lang for _, lang, _ in expected} == {"one", "two"}
    predicted = model.predict(create_local_df(spark, expected, "text string"))
    assert_rows(predicted.drop("bits_per_byte"), expected)


def test_predicts_undetermined_without_training_examples(spark):
    model = LanguageModel.fit(create_local_df(spark, [], EXAMPLES_SCHEMA))
    assert_rows(
        model.predict(make_documents(spark, ["word"])), [(0, "word", "und", 0.0, None)]
    )
    assert model.predict(make_documents(spark, [])).collect() == []

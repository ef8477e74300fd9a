"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm import transducers as classes
from holdshort.llm.lexicon import LEXICON_WORDS
from holdshort.llm.toxicity import ToxicityModel
from holdshort.llm.transducers import INSULT, ClauseGrammar, Transducer, compose
from tests.helpers import assert_rows, records
from tests.llm.helpers import make_documents, get_physical_plan, make_random_text

LABELS_SCHEMA = "doc_id long, toxic int"

CLAUSE_WEIGHTS = {
    "What an idiot.": 1.0,
    "YOU’RE an IDIOT!": 2.0,
    "You are not an idiot.": 0.4,
    "Not that, idiot.": 1.0,
    "You are not. Idiot": 1.0,
    "It was you\nIdiot": 1.0,
    'They said "you idiot" to me.': 0.4,
    "They said «hello» to the idiot.": 1.0,
    "Kill the process before you leave.": 0.0,
    "I will kill you.": 3.0,
    "I would never hurt you.": 0.6,
    "Je vais te tuer.": 3.0,
    "I told you I will kill you.": 3.0,
    "She told me: I will kill you.": 0.6,
    "I am killing you.": 3.0,
    "Voy a matarte.": 3.0,
    "Je vais t’égorger.": 3.0,
    "Ich werde dich morgen umbringen.": 3.0,
    "We'll murder all of you and strangle your whole family.": 6.0,
    "You idiots!": 2.0,
    "Kill your process.": 0.0,
    "Kill the jobs you started.": 0.0,
    "This will hurt your performance.": 0.0,
    "That could hurt you.": 0.3,
    "Idiotic is another word.": 0.0,
    "idiot " * 100: 6.0,
    "Idiot! Moron! I'll stab you": 5.0,
}


def test_composition_chains_outputs_and_multiplies_weights():
    counter = Transducer(0, lambda n, symbol: (n + 1, symbol + n, 2.0))
    doubler = Transducer("s", lambda state, symbol: (state, 2 * symbol, 3.0))
    assert compose(counter, doubler).arc((5, "s"), 1) == ((6, "s"), 12, 6.0)


def compute_reference_match_weights(clause):
    """Return the weight names for each match, using token lookbehind instead of a transducer."""
    match_weights, verb_pos, mode = [], None, "own"
    pronoun_classes = (classes.TARGET, classes.OBJECT, classes.ADDRESS)

    def find_preceding(pos, window_size, *word_classes):
        return next(
            (s for s in reversed(clause[:pos][-window_size:]) if s in word_classes),
            None,
        )

    def is_verb_object(pos):
        gap = "".join(
            "a" if s == classes.ADDRESS else "w"
            for s in clause[verb_pos + 1 : pos]
            if s != classes.FILLER
        )
        return re.fullmatch("(aw?)*", gap)

    for pos, symbol in enumerate(clause):
        weight_names = set()
        pronoun = find_preceding(pos, 2, *pronoun_classes)
        if symbol in (classes.THREAT, classes.AIMED_THREAT):
            verb_pos, is_threat = (
                pos,
                symbol == classes.AIMED_THREAT or pronoun == classes.OBJECT,
            )
        else:
            is_person = symbol in pronoun_classes[:2] or (pronoun, symbol) == (
                pronoun_classes[2],
                classes.PERSON,
            )
            is_threat = is_person and verb_pos is not None and is_verb_object(pos)
        if is_threat:
            weight_names = {"threat_weight"}
            if (
                find_preceding(verb_pos, 2, classes.THING, classes.SPEAKER)
                == classes.THING
            ):
                weight_names.add("impersonal_factor")
            verb_pos = None
        elif symbol in (INSULT, classes.SUSPECT):
            weight_names = {"insult_weight" if symbol == INSULT else "suspect_weight"}
            weight_names |= (
                {"aimed_factor"} if find_preceding(pos, 4, *pronoun_classes) else set()
            )
        if weight_names:
            if (
                find_preceding(pos, 4, classes.NEGATION, classes.PAUSE)
                == classes.NEGATION
            ):
                weight_names.add("negated_factor")
            match_weights.append(
                sorted(weight_names | ({"reported_factor"} if mode != "own" else set()))
            )
        if symbol == classes.QUOTE:
            mode = "quoted" if mode == "told" else "own"
        elif (mode, symbol) == ("own", classes.REPORT) and not find_preceding(
            pos, 2, classes.SPEAKER
        ):
            mode = "told"
    return match_weights


def test_compiled_grammar_matches_lookbehind_reference():
    scorer = ClauseGrammar().compile()
    rng = random.Random(0)
    seen_patterns = set()
    for _ in range(20_000):
        clause = rng.choices(classes.WORD_CLASSES[:-1], k=12)
        pattern_ids, _ = scorer.matches(clause)
        assert [
            scorer.patterns[pattern_id] for pattern_id in pattern_ids
        ] == compute_reference_match_weights(clause)
        seen_patterns.update(pattern_ids)
    assert len(seen_patterns) == len(scorer.patterns) == 24


def test_fit_learns_arc_weights_from_labels(spark):
    label_by_text = {
        "What an idiot": 1,
        "They said idiot": 1,
        "No idiot": 0,
        "What a day": 0,
    }
    texts = [*label_by_text] * 100
    labels_df = create_local_df(
        spark, [(i, label_by_text[text]) for i, text in enumerate(texts)], LABELS_SCHEMA
    )
    model = ToxicityModel().fit(make_documents(spark, texts), labels_df)
    default_grammar = ClauseGrammar()
    assert model.grammar.reported_factor > 3 * default_grammar.reported_factor
    assert model.grammar.negated_factor < default_grammar.negated_factor
    assert model.grammar.threat_weight == default_grammar.threat_weight
    filtered_df = model.drop_toxic(make_documents(spark, label_by_text)).select("text")
    assert_rows(filtered_df, [("No idiot",), ("What a day",)])


def test_clause_weights_follow_grammar(spark):
    scored_df = ToxicityModel().score(make_documents(spark, CLAUSE_WEIGHTS))
    assert_rows(
        scored_df.select("text", "clause_weight", F.col("score") >= 0.3),
        [(text, weight, weight >= 1) for text, weight in CLAUSE_WEIGHTS.items()],
    )
    assert get_physical_plan(scored_df).count("EvalPython") == 1


def test_fit_learns_insults_and_ignores_benign_words_in_near_duplicates(spark):
    def make_text(i):
        insult = "" if i % 8 else ["zorblat", "Quibnik"][i % 16 // 8]
        return f"{make_random_text(i, 30)} {insult} {make_random_text(-i - 1, 30)}"

    near_duplicates = [
        f"zorblat is here with harmless rare words {i}" for i in range(60)
    ]
    docs_df = make_documents(spark, [*map(make_text, range(400)), *near_duplicates])
    labels = [(i, int(i % 8 == 0 or i >= 400)) for i in range(100, 460)]
    model = ToxicityModel().fit(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))
    assert model.lexicon.keys() - LEXICON_WORDS.keys() == {"zorblat", "quibnik"}
    with pytest.raises(ValueError, match="lexicon"):
        ToxicityModel().fit(
            docs_df,
            create_local_df(spark, labels, LABELS_SCHEMA),
            max_lexicon_bytes=100,
        )
    filtered_holdout_df = model.drop_toxic(docs_df.filter("doc_id < 100")).select(
        "doc_id"
    )
    assert_rows(filtered_holdout_df, [(i,) for i in range(100) if i % 8])


def test_rare_inflections_are_pooled_by_stem_unless_mostly_benign(spark):
    rare_forms = [f"zorblat{suffix}" for suffix in "a e en er es i o um".split()]
    frequent_forms = [
        "quibnika",
        "quibniko",
        "quibniki",
        "quibnike",
        "quibniku",
        "quibniky",
    ]
    toxic_words = [*rare_forms, *frequent_forms * 8, "quibnikton", "lonesome"]
    words = [*toxic_words, "zorblatsch", "quibnikville", "quibnikshire", *[""] * 600]
    texts = [
        f"{make_random_text(i, 30)} {word} {make_random_text(-i - 1, 30)}"
        for i, word in enumerate(words)
    ]
    labels = [(i, int(i < len(toxic_words))) for i in range(len(words))]
    model = ToxicityModel().fit(
        make_documents(spark, texts), create_local_df(spark, labels, LABELS_SCHEMA)
    )
    assert {word for word in words if model.lexicon.get(word) == INSULT} == {
        *rare_forms,
        *frequent_forms,
    }

    assert model.stems == {"zorblat"}
    expected_weights = {
        "Zorblatissimo": 0.4,
        "You zorblatissimo": 0.8,
        "No zorblatissimo": 0.08,
        "zorblaty zorblatz zorblaten": 1.8,
        "zorblatsch zorbing quibnikburg": 0.0,
    }
    scored_df = model.score(make_documents(spark, expected_weights))
    assert_rows(scored_df.select("text", "clause_weight"), expected_weights.items())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    benign_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 10**6),
    ]
    rows = [*benign_rows, (5, make_random_text(0, 400_000) + ". I will kill you")]
    docs_df = create_local_df(spark, rows, "doc_id long, text string").withColumn(
        "score", F.lit("old")
    )
    model = ToxicityModel().fit(docs_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert model == ToxicityModel()
    assert_rows(model.drop_toxic(docs_df), [(*row, "old") for row in benign_rows])
    scores = sorted(score for (score,) in records(model.score(docs_df).select("score")))
    assert scores == pytest.approx([0.047] * 6 + [0.927], abs=0.001)
    assert model.score(docs_df.limit(0)).collect() == []

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm import prefix_filter, set_tiles
from holdshort.llm.batches import sizes_to_offsets
from holdshort.llm.near_duplicates import NearDuplicateDetector
from holdshort.llm.prefix_filter import find_candidate_pairs
from holdshort.llm.setsketch import JointLikelihood, SetSketch, hash_shingle_sets
from holdshort.llm.shingle_similarity import ShingleSimilarity
from tests.helpers import assert_rows, records
from tests.llm.helpers import (
    make_documents,
    make_random_text,
    find_connected_components,
)


def make_shingles(text, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def build_sketches(sets):
    return SetSketch().registers(
        np.concatenate(sets), sizes_to_offsets([len(s) for s in sets])
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["the", f"edit{seed}"])
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_set_sizes_match_exact_shingle_counts(width):
    texts = [
        "",
        " \n",
        "One",
        "one",
        " a  b\ta b\x0ba",
        "É é\xa0e",
        "x y " * 9,
        make_random_text(0, 500),
        "",
    ]
    _, offsets = hash_shingle_sets(pa.array(texts), width)
    assert np.diff(offsets).tolist() == [
        len(make_shingles(text, width)) for text in texts
    ]


def test_merged_sketches_match_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    first, second, union = build_sketches(
        [elements[:150_000], elements[100_000:], elements]
    )
    assert (SetSketch.merge(first, second) == union).all()


@pytest.mark.parametrize("n_shared", [30, 80, 94])
def test_joint_estimate_is_accurate_with_no_false_negatives(n_shared):
    unions = np.random.default_rng(1).integers(0, 2**64, (2000, 100), np.uint64)
    a, b = unions[:, :97], unions[:, 97 - n_shared :]
    sizes = np.full(2000, a.shape[1]), np.full(2000, b.shape[1])
    likelihood = JointLikelihood(
        SetSketch(), (build_sketches(a), build_sketches(b)), sizes
    )
    assert likelihood.estimate().mean() == pytest.approx(n_shared / 100, abs=0.005)
    assert likelihood.estimate().std() < 0.025
    assert (likelihood.may_reach(0.8) == (n_shared >= 80)).all()
    matching_bands = (
        (build_sketches(a) == build_sketches(b)).reshape(2000, 48, 6).all(axis=2)
    )
    assert matching_bands.mean() == pytest.approx((n_shared / 100) ** 6, abs=0.01)


def test_prefix_filter_prunes_candidates_with_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "_TILE_ADVANTAGE", 0)
    base = make_random_text(0, 60)
    sets = [
        make_shingles(apply_random_edits(base, seed, seed % 7), 2)
        for seed in range(300)
    ]
    rows = [(i, i % 50, [hash(shingle) for shingle in s]) for i, s in enumerate(sets)]
    df = create_local_df(
        spark, rows, "doc_id long, component long, elements array<long>"
    )
    candidates = {tuple(sorted(pair)) for pair in records(find_candidate_pairs(df, 80))}
    cross_component = [
        (a, b) for a, b in combinations(range(300), 2) if a % 50 != b % 50
    ]
    assert (
        {(a, b) for a, b in cross_component if is_similar(sets[a], sets[b])}
        <= candidates
        <= set(cross_component)
    )
    assert len(candidates) < len(cross_component) / 2


def test_groups_templated_pages_without_enumerating_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_tiles, "_SETS_PER_BLOCK", 150)
    monkeypatch.setattr(set_tiles, "_ELEMENTS_AT_ONCE", 100)
    rng = random.Random(0)
    template = make_random_text(0, 300).split()
    texts = [
        " ".join(
            word if i % 9 else f"{word}{rng.randrange(4)}"
            for i, word in enumerate(template)
        )
        for _ in range(500)
    ]
    sets = [make_shingles(text, 2) for text in texts]
    edges = [
        (a, b) for a, b in combinations(range(500), 2) if is_similar(sets[a], sets[b])
    ]
    component_by_doc = find_connected_components(edges)
    assert 10 < len(set(component_by_doc.values())) < len(component_by_doc) < 500

    rows = [(i, i, [hash(shingle) for shingle in s]) for i, s in enumerate(sets)]
    df = create_local_df(
        spark, rows, "doc_id long, component long, elements array<long>"
    )
    candidates = records(find_candidate_pairs(df, 80))
    assert len(candidates) < 5 * len(sets)
    assert (
        find_connected_components(p for p in candidates if tuple(sorted(p)) in edges)
        == component_by_doc
    )
    result = NearDuplicateDetector(ShingleSimilarity(shingle_words=2)).groups(
        make_documents(spark, texts)
    )
    expected = [(i, component_by_doc.get(i, i)) for i in range(500)]
    assert_rows(result.select("doc_id", "component_id"), expected)


def test_groups_match_brute_force(spark, no_broadcasts):
    base = make_random_text(0, 100)
    long_text = make_random_text(1, 60_000)
    passage = make_random_text(2, 60)
    texts = [
        *(apply_random_edits(base, seed, seed % 9) for seed in range(250)),
        *(
            " ".join(make_random_text(3, 300).split()[start : start + 100])
            for start in range(0, 200, 8)
        ),
        *(f"{passage} {make_random_text(seed, seed % 30)}" for seed in range(100, 160)),
        *(
            apply_random_edits(make_random_text(seed // 6, 50), seed, seed % 6)
            for seed in range(600, 720)
        ),
        *[make_random_text(4, 30)] * 250,
        *[
            long_text,
            apply_random_edits(long_text, 0, 50),
            long_text[: len(long_text) // 2],
            None,
            None,
            "",
            "",
            " ",
        ],
        *["Word", "word ", "É", "é", "a b c d e f", "a b c d e", "a b c d"],
    ]
    random.Random(0).shuffle(texts)
    sets = [make_shingles(text, 2) for text in texts]
    candidates = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a]) < 2 * len(sets[b]) < 4 * len(sets[a])
    )
    component_by_doc = find_connected_components(
        (a, b) for a, b in candidates if is_similar(sets[a], sets[b])
    )
    result = NearDuplicateDetector(ShingleSimilarity(shingle_words=2)).groups(
        make_documents(spark, texts)
    )
    components = [component_by_doc.get(i, i) for i in range(len(sets))]
    assert_rows(
        result,
        [
            (i, len(sets[i]), component, component == i)
            for i, component in enumerate(components)
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text(0, 200)
    retained_rows = [(1, text), (3, None), (4, ""), (None, text), (5, "first text")]
    duplicate_rows = [
        (1, text),
        (2, apply_random_edits(text, 0, 1)),
        (5, "second text"),
        (6, "second text"),
    ]
    docs = create_local_df(
        spark, duplicate_rows + retained_rows, "doc_id long, text string"
    )
    colliding_df = docs.withColumns(
        dict.fromkeys(["kept", "count", "doc"], F.lit("mine"))
    )
    assert_rows(
        NearDuplicateDetector().drop(colliding_df),
        [(*row, "mine", "mine", "mine") for row in retained_rows],
    )

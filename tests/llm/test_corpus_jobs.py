"""Evaluate the built-in jobs and the pipeline on the supplied corpus against held-out labels."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdshort.cluster import create_local_df
from holdshort.llm import queries
from tests.helpers import Stopped, assert_rows, auc, get_data_dir, records
from tests.llm.helpers import get_physical_plan, make_random_text

QUERIES = [
    corpus_pipeline.run,
    queries.source_mixture,
    queries.quality_rules,
    queries.toxicity,
    queries.language_id,
    queries.token_counts,
    queries.piece_encoding,
    queries.exact_top_k,
]


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def with_truth(result_of, data_dir):
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    ground_truth = docs.merge(labels, how="left")
    return lambda query: result_of(query).to_pandas().merge(ground_truth)


def test_toxicity_on_held_out_labels(with_truth):
    scored = with_truth(queries.toxicity)
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scored.doc_id
    ]
    held_out = scored[scored.held_out & scored.toxic.notna()]
    assert auc(held_out.toxic, held_out.score) > 0.75
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03


def test_quality_rules_agree_with_labels(with_truth):
    result = with_truth(queries.quality_rules)
    assert not result.kept[result.base_failed].any()
    pass_rates = result[~result.base_failed].groupby("quality").kept.mean()
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99


def test_language_id_on_held_out_documents(with_truth):
    held_out = with_truth(queries.language_id).query("held_out")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.score.between(0, 1).all()


def test_mixture_matches_target_weights(result_of):
    mixed = result_of(queries.source_mixture).to_pandas()
    tokens = mixed.query("domain == 'short_form'").groupby("lang").n_tokens.sum()
    target_weights = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
    assert (tokens / tokens.sum()).to_dict() == pytest.approx(target_weights, abs=0.02)


def test_token_counts_match_encoded_lengths(with_truth):
    joined = with_truth(queries.token_counts).merge(
        with_truth(queries.piece_encoding), on="doc_id"
    )
    assert len(joined) == 1000 and joined.round_trips.all()
    assert (joined.n_tokens_x == joined.token_ids.map(len)).all()


def test_top_k_matches_brute_force(result_of, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    matrix = np.floor(1024 * np.stack(embeddings.embedding).astype(float))
    scores = pd.DataFrame(matrix @ matrix.T, embeddings.vec_id, embeddings.vec_id)
    result = (
        result_of(queries.exact_top_k)
        .to_pandas()
        .sort_values("rank")
        .groupby("query_id")
    )
    assert result.vec_id.agg(list).to_dict() == {
        i: scores[i].drop(i).nlargest(10).index.tolist()
        for i in embeddings.vec_id
        if i % 100 == 0
    }


def test_pipeline_outputs_clean_deduplicated_encoded_documents(with_truth):
    result = with_truth(corpus_pipeline.run)
    assert result.round_trips.all() and result.doc_id.value_counts().max() == 2
    distinct = result.drop_duplicates("doc_id")
    assert len(distinct) > 400 and distinct.text.is_unique
    assert distinct.quality.mean() > 0.98 and distinct.toxic.mean() < 0.06


def test_pipeline_allocates_budget_in_encoded_tokens(spark):
    # Synthetic texts with equal word counts; the numeric ones encode to several times more tokens.
    rows = [(i, "the " * 20, "plain", "en", "s") for i in range(300)]
    rows += [(i, "12345 " * 20, "digits", "en", "s") for i in range(300, 400)]
    schema = "doc_id long, text string, domain string, lang string, source string"
    mixed = corpus_pipeline.mix_sources(spark, create_local_df(spark, rows, schema), "")
    assert "EvalPython" not in get_physical_plan(mixed)
    encoded = corpus_pipeline.encode(spark, mixed, "")
    tokens = dict(records(encoded.groupBy("domain").sum("n_tokens")))
    assert tokens["digits"] == pytest.approx(tokens["plain"], rel=0.01)


def test_interrupted_run_resumes_after_completed_stages(spark, tmp_path, monkeypatch):
    equal_length_texts = [f"{make_random_text(0, 20)} {i:02}" for i in range(12)]
    rows = [
        (i, t, "code" if i < 3 else "news", "en", "s")
        for i, t in enumerate(equal_length_texts)
    ]
    schema = "doc_id long, text string, domain string, lang string, source string"
    for corpus in ("first", "second"):
        create_local_df(spark, rows, schema).write.parquet(
            f"{tmp_path}/{corpus}/documents.parquet"
        )

    def raise_stopped(*_):
        raise Stopped

    def run_pipeline(corpus, *stages):
        named_stages = list(zip(["near_duplicates", "source_mixture"], stages))
        monkeypatch.setattr(corpus_pipeline, "STAGES", named_stages)
        return corpus_pipeline.run(spark, f"{tmp_path}/{corpus}", f"{tmp_path}/out")

    with pytest.raises(Stopped):
        run_pipeline("first", lambda _, docs, __: docs, raise_stopped)
    mixed = run_pipeline("first", raise_stopped, corpus_pipeline.mix_sources)
    assert_rows(mixed.groupBy("domain").count(), [("code", 6), ("news", 6)])
    order = corpus_pipeline.get_reading_order(spark, f"{tmp_path}/out")
    assert_rows(order.select("doc_id"), records(mixed.select("doc_id")))
    assert_rows(order.where("epoch = 1").select("doc_id"), [(0,), (1,), (2,)])
    with pytest.raises(ValueError, match="holds a run"):
        run_pipeline("second", raise_stopped)


def test_every_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, tmp_path
):
    create_local_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        (0, None, None, None),
        (1, "", "en", "s"),
        *[(2, make_random_text(2, 30), "en", "s")] * 2,
        (3, make_random_text(3, 50_000), None, "s"),
        (None, make_random_text(4, 30), "en", "s"),
    ]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    colliding_columns = [
        "score",
        "kept",
        "label",
        "doc",
        "given",
        "domain",
        "epoch",
        "component",
    ]
    docs = docs.withColumns(dict.fromkeys(colliding_columns, F.lit("mine")))
    expected = {
        "toxicity": {0, 1, 2, 3, None},
        "quality_rules": {2, 3, None},
        "near_duplicates": {0, 1, 2, 3, None},
        "source_mixture": {2, 3, None},
        "piece_encoding": {0, 1, 2, 3, None},
    }

    def check_stage(name, stage):
        result = stage(spark, docs, str(tmp_path)).toArrow()
        assert set(result["doc_id"].to_pylist()) == expected[name]
        assert all(
            set(result[column].to_pylist()) == {"mine"} for column in colliding_columns
        )
        assert name == "piece_encoding" or result.column_names == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []

    assert [name for name, _ in corpus_pipeline.STAGES] == list(expected)
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_stage, *zip(*corpus_pipeline.STAGES)))

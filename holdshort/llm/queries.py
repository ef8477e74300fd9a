"""Predefined corpus jobs over a directory of Parquet tables.

The tables are documents (doc_id, text, lang, source), labels (doc_id, quality, toxic) and
embeddings (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import make_scratch_path
from holdshort.llm.impact_index import ImpactIndex, quantize_vector
from holdshort.llm.labelled import is_held_out
from holdshort.llm.language_id import LanguageModel
from holdshort.llm.near_duplicates import NearDuplicateDetector
from holdshort.llm.piece_codec import encode_texts
from holdshort.llm.quality import evaluate_quality, learn_quality_rules
from holdshort.llm.recipes import (
    EMBEDDING_CLUSTERING,
    TRAINING_SHARDING,
    audit_cleaning_filters,
    sample_training_mixture,
)
from holdshort.llm.shingle_similarity import ShingleSimilarity
from holdshort.llm.token_counts import with_token_counts
from holdshort.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of documents that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, with one row per document for each epoch it appears in."""
    return sample_training_mixture(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, training_labels(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group at 80% Jaccard similarity of word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return NearDuplicateDetector(
        ShingleSimilarity(shingle_words=2, min_percent=80)
    ).groups(docs)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return with_token_counts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel().fit(docs, training_labels(spark, data_dir))
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
        "clause_weight",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vec_id, find the top 10 other embeddings by fixed-point inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return ImpactIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), 10, skip_own=True
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).predict(docs)
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per language and step for every ordering of the five cleaning filters."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_cleaning_filters(docs, labels)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shuffled shards and return a manifest of the written rows.

    A document's size is its byte length plus one for a separator. Shards are balanced by row count,
    so assignments are not stable when shards are added, and grown_shard is null.
    """
    docs = read_table(spark, data_dir, "documents")
    stored = TRAINING_SHARDING.write(docs, make_scratch_path(spark, "shards"))
    content = F.coalesce("text", F.lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters with three iterations of fixed-point k-means."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 64).alias("vector")
    )
    assignments, clusters, _ = EMBEDDING_CLUSTERING.fit(vectors)
    total_inertia = clusters.selectExpr(
        "IF(count(inertia) = count(*), try_sum(inertia), NULL)"
    ).first()[0]
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("long").alias("inertia"),
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias(
            "sha256"
        ),
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").selectExpr(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "sha256 AS centroid_sha256",
    )

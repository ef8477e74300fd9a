"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where sf_dir contains the documents and labels tables.
Every stage except the last preserves its input columns. Null or empty text passes the toxicity
filter and fails the quality filter; later stages inherit their operators' edge-case handling.
Long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from holdshort.cluster import make_scratch_path
from holdshort.llm.near_duplicates import NearDuplicateDetector
from holdshort.llm.piece_codec import encode_texts
from holdshort.llm.pieces import Vocabulary
from holdshort.llm.quality import drop_low_quality, learn_quality_rules
from holdshort.llm.queries import read_table, training_labels
from holdshort.llm.recipes import sample_training_mixture
from holdshort.llm.shingle_similarity import ShingleSimilarity
from holdshort.llm.toxicity import ToxicityModel
from holdshort.sources.versions import VersionedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the clause-grammar toxicity model to the labels and drop the documents it flags."""
    return ToxicityModel().fit(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base rule or a rule learned from the labels."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% five-word shingle similarity."""
    return NearDuplicateDetector(
        ShingleSimilarity(shingle_words=5, min_percent=80)
    ).drop(docs)


def _build_training_mixture(docs: DataFrame) -> DataFrame:
    columns = [
        "doc_id",
        "text",
        "lang",
        "source",
        *{"domain"}.intersection(docs.columns),
    ]
    return sample_training_mixture(
        docs.selectExpr(*columns, "struct(*) AS given"), in_pieces=True
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, counting tokens with the final stage's tokenizer.

    A document sampled in two epochs produces two rows.
    """
    return _build_training_mixture(docs).select("given.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether decoding restores the original.

    Existing token_ids, n_tokens and round_trips columns are overwritten.
    """
    return encode_texts(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixture", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each stage's output as the Parquet table `docs`.

    Each stage publishes under its name in `output_dir`, which defaults to a new scratch path.
    Rerunning with the same directory resumes after the last completed stage.
    """
    # Fail fast if the tokenizer is missing, rather than after four stages.
    Vocabulary.load()
    run_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, f"{run_dir}/{name}")
        if not stage_output.numbers():
            with stage_output.publish() as version:
                version.notes["input"] = sf_dir
                version.write("docs", stage(spark, docs, sf_dir))
        latest = stage_output.latest()
        if latest.notes["input"] != sf_dir:
            raise ValueError(
                f"{run_dir} holds a run on {latest.notes['input']}; use another."
            )
        docs = latest.read("docs")
    return docs


def get_reading_order(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the epoch and shuffle key of each document occurrence in a completed run."""
    docs = VersionedFolder(spark, f"{output_dir}/near_duplicates").latest().read("docs")
    return _build_training_mixture(docs).select(
        "doc_id", "domain", "lang", "source", "epoch", "shuffle_key"
    )

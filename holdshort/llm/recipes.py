"""Production configuration for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df
from holdshort.llm.clustering import KMeansClustering
from holdshort.llm.filter_audit import audit_filters, text_digest, with_duplicate_flag
from holdshort.llm.mixing import MixtureLevel, Mixture
from holdshort.llm.quality import extract_words
from holdshort.llm.sharding import RoundRobinSharder
from holdshort.llm.token_counts import token_count
from holdshort.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA
from holdshort.operators.joins import Lookup

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

LONG_FORM_CHARS = 8000

# The token budget equals the corpus token count. Sources are weighted equally within a language,
# and no document is sampled more than twice.
TRAINING_MIXTURE = Mixture(
    levels=(
        MixtureLevel("domain", {"short_form": 0.7, "long_form": 0.3}),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}, default=0.02
        ),
        MixtureLevel("source"),
    ),
    max_epochs=2.0,
)

TRAINING_SHARDING = RoundRobinSharder(n_shards=8)
EMBEDDING_CLUSTERING = KMeansClustering(k=16, dimensions=64, rounds=3)

# Rejection condition per filter: too short, repetitive, excess uppercase, markup, exact duplicate.
CLEANING_FILTERS = {
    "A": "n_words < 200",
    "B": "100L * n_distinct_words < 50L * n_words",
    "C": "100L * n_capitals > 3L * n_code_points",
    "D": "has_markup",
    "E": "is_copy",
}


def create_url_rules_df(spark: SparkSession) -> DataFrame:
    """Return URL_RULES as a DataFrame."""
    return create_local_df(spark, URL_RULES, RULE_SCHEMA)


def sample_training_mixture(docs: DataFrame, in_pieces: bool = False) -> DataFrame:
    """Sample documents according to TRAINING_MIXTURE.

    Sizes are measured in words, or in tokens of the standard tokenizer if `in_pieces` is true.
    If there is no `domain` column, documents are classified as short or long form by length.
    """
    if "domain" not in docs.columns:
        domain = F.when(F.length("text") >= LONG_FORM_CHARS, "long_form").otherwise(
            "short_form"
        )
        docs = docs.withColumn("domain", domain)
    if in_pieces:
        return TRAINING_MIXTURE.select(
            docs, token_count(docs.sparkSession), F.col("text") != ""
        )
    return TRAINING_MIXTURE.select(docs, F.size(extract_words("text")))


def audit_cleaning_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit CLEANING_FILTERS by language, counting the good and toxic documents they remove.

    Texts are read once without truncation, and null is treated as empty. Duplicates are detected
    across languages. A document with multiple labels counts as good or toxic if any label does.
    """
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    text_stats = texts.withColumn("words", extract_words("text")).select(
        "doc_id",
        "lang",
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.length("text").alias("n_code_points"),
        F.col("text").rlike("[#$%&*|]").alias("has_markup"),
        text_digest(F.col("text")).alias("digest"),
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS is_good"),
        F.expr("bool_or(toxic = 1) AS is_toxic"),
    )
    flagged = with_duplicate_flag(checkpoint(text_stats))
    labelled = Lookup.of(doc_labels).attach(flagged, ["doc_id"], "digest")
    reject_conditions = {
        name: F.expr(condition) for name, condition in CLEANING_FILTERS.items()
    }
    tracked_flags = {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")}
    return audit_filters(labelled, reject_conditions, F.col("lang"), tracked_flags)

"""Labelled training data and the 25% holdout split for document filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import DEFAULT_SEED, is_binary, seeded_uniform
from holdshort.operators.joins import Lookup

MAX_LABELS = 500_000


def is_held_out() -> Column:
    """Return true for the 25% of doc_id values held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def join_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Join documents to their binary (0 or 1) labels on doc_id and return (text, label).

    Labels are deduplicated, and documents with conflicting labels are dropped. If more than
    `max_labels` remain, they are randomly downsampled to about that many. This keeps them small
    enough to broadcast, which avoids shuffling the corpus.
    """
    consistent_labels = (
        labels.filter(is_binary(label_column) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.min(label_column).cast("int").alias("label"),
            F.max(label_column).alias("highest"),
        )
        .filter("label = highest")
        .drop("highest")
    )
    fraction = max_labels / max(consistent_labels.count(), 1)
    sampled_labels = Lookup.of(
        consistent_labels.filter(
            seeded_uniform("labels", DEFAULT_SEED, "doc_id") < fraction
        )
    )
    return sampled_labels.attach(
        docs.select("doc_id", "text"), ["doc_id"], "text", "inner"
    ).drop("doc_id")

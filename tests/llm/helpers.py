"""Synthetic text generators and brute-force reference implementations shared across tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdshort.cluster import create_local_df


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds rarely share word sequences."""
    rng = random.Random(seed)
    syllables = "ba ko mi su ren tal vo pi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with zero-based document IDs."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

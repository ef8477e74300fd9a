"""Cluster near-duplicate documents by the similarity of their word shingle sets.

1. Compute a SetSketch for each text and collapse exact duplicates.
2. Assign texts that match on a band of registers to the same LSH bucket.
3. Compare each text with the pivot (most central text) of each of its buckets. This takes linear
   work and connects almost all near duplicates, regardless of how many there are.
4. In buckets that still span several components, treat all cross-component pairs as candidates.
   Small buckets enumerate the pairs; large buckets prune them with an exact prefix filter.

Each comparison starts with a maximum-likelihood similarity estimate from the two sketches. Texts
are joined in and their full shingle sets intersected only for pairs that may meet the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.llm.batches import sanitize_text
from holdshort.llm.components import connected_components, with_component
from holdshort.llm.prefix_filter import find_candidate_pairs
from holdshort.llm.setsketch import REGISTER_DTYPE
from holdshort.llm.shingle_similarity import ShingleSimilarity
from holdshort.operators.joins import Lookup, find_hot_keys, salted_join


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds near duplicates in (doc_id, text) rows. `crowded_above` only sets the search strategy.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Rows that share a doc_id are one document, which can match on any of its texts. Rows
    with a null doc_id cannot be identified, so they get no component and are kept. Other columns
    are ignored. Empty input produces empty output.
    """

    similarity: ShingleSimilarity = ShingleSimilarity()
    crowded_above: int = 16

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id (smallest connected doc_id) and kept per row."""
        docs = docs.select("doc_id", sanitize_text("text").alias("text"))
        sketched = docs.withColumn("sketch", self.similarity.sketched("text"))
        sketched = checkpoint(sketched.select("doc_id", "sketch.*"))
        eligible = sketched.filter("doc_id IS NOT NULL AND size > 0")
        distinct_texts = checkpoint(
            eligible.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.max("doc_id").alias("last_id"),
                F.first("size").alias("size"),
                F.first("registers").alias("registers"),
            )
        )
        dup_digests = distinct_texts.filter("doc_id != last_id").selectExpr(
            "digest", "doc_id AS first_id"
        )
        exact_dups = salted_join(
            eligible.select("digest", "doc_id"), dup_digests, ["digest"], "doc_id"
        )
        edges = self._links(docs, distinct_texts).union(exact_dups.drop("digest"))

        rows = sketched.select("doc_id", "size", "digest")
        return with_component(
            rows, connected_components(edges), "doc_id", "digest"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping each group's smallest doc_id with all columns unchanged.

        If several rows share that id, the one with the smallest text is kept.
        """
        id_counts = (
            self.groups(docs)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", "kept")
            .count()
        )
        dup_ids = Lookup.of(id_counts.filter("NOT kept OR count > 1"))
        packed = docs.select("doc_id", "text", F.struct("*").alias("doc"))
        deduped = dup_ids.attach(packed, ["doc_id"], "text", "left_anti").select("doc")
        repeated_ids = dup_ids.view(lambda df: df.filter("kept"))
        if not repeated_ids.table.isEmpty():
            ties = repeated_ids.attach(packed, ["doc_id"], "text", "left_semi").groupBy(
                "doc_id"
            )
            deduped = deduped.union(
                ties.agg(F.min_by("doc", sanitize_text("text"))).drop("doc_id")
            )
        return deduped.select("doc.*")

    def _links(self, docs: DataFrame, distinct_texts: DataFrame) -> DataFrame:
        """Return id pairs with the same connected components as the full similarity graph."""
        members = checkpoint(self._bucket_members(distinct_texts))
        member_ids = Lookup.of(members.select("doc_id").distinct())
        sketches = member_ids.attach(distinct_texts, ["doc_id"], "digest", "left_semi")
        sketches = checkpoint(sketches.select("doc_id", "size", "registers"))
        texts = checkpoint(
            member_ids.attach(docs, ["doc_id"], "text", "left_semi").distinct()
        )
        hot_keys = find_hot_keys(members, ["bucket"])

        most_central_id = F.min(F.struct(-F.col("centrality"), "doc_id"))["doc_id"]
        pivots = members.groupBy("bucket").agg(most_central_id.alias("pivot"))
        members_with_pivot = salted_join(
            members, pivots, ["bucket"], "doc_id", hot=hot_keys
        )
        pivot_pairs = checkpoint(
            _deduplicate_pairs(members_with_pivot.select("doc_id", "pivot"))
        )
        components = connected_components(self._confirmed(pivot_pairs, sketches, texts))

        members = with_component(
            members.drop("centrality"), components, "doc_id", "bucket"
        )
        buckets = members.groupBy("bucket").agg(
            F.expr("min(component) != max(component) AS mixed")
        )
        unresolved = checkpoint(
            salted_join(
                members,
                buckets.filter("mixed"),
                ["bucket"],
                "doc_id",
                "left_semi",
                hot_keys,
            )
        )
        new_pairs = self._pairs_across_components(unresolved, texts).join(
            pivot_pairs, ["a", "b"], "anti"
        )
        return components.union(self._confirmed(checkpoint(new_pairs), sketches, texts))

    def _bucket_members(self, sketches: DataFrame) -> DataFrame:
        """Return (doc_id, centrality, bucket, n_members) for buckets with at least two texts.

        A text's centrality is the total size of its buckets, which is highest for the original of
        many edited copies.
        """
        band_bytes = self.similarity.sketch.band_width * REGISTER_DTYPE.itemsize
        band_hashes = [
            F.xxhash64(
                F.lit(band), F.substring("registers", 1 + band * band_bytes, band_bytes)
            )
            for band in range(self.similarity.sketch.n_bands)
        ]
        doc_buckets = sketches.select(
            "doc_id", F.explode(F.array(*band_hashes)).alias("bucket")
        )
        bucket_sizes = doc_buckets.groupBy("bucket").agg(
            F.count("*").alias("n_members")
        )
        return (
            salted_join(
                doc_buckets, bucket_sizes.filter("n_members > 1"), ["bucket"], "doc_id"
            )
            .groupBy("doc_id")
            .agg(
                F.sum("n_members").alias("centrality"),
                F.collect_list(F.struct("bucket", "n_members")).alias("buckets"),
            )
            .select("doc_id", "centrality", F.inline("buckets"))
        )

    def _pairs_across_components(
        self, members: DataFrame, texts: DataFrame
    ) -> DataFrame:
        is_large_bucket = F.col("n_members") > self.crowded_above
        small_bucket_pairs = (
            members.filter(~is_large_bucket)
            .groupBy("bucket")
            .agg(F.collect_list(F.struct("component", "doc_id")).alias("few"))
            .select("few", F.inline("few"))
            .selectExpr(
                "doc_id", "explode(filter(few, x -> x.component < component).doc_id)"
            )
        )
        large_bucket_docs = (
            members.filter(is_large_bucket).select("doc_id", "component").distinct()
        )
        elements = self.similarity.hashed("text").alias("elements")
        sets = large_bucket_docs.join(texts, "doc_id").select(
            "doc_id", "component", elements
        )
        return _deduplicate_pairs(
            small_bucket_pairs.union(
                find_candidate_pairs(sets, self.similarity.min_percent)
            )
        )

    def _confirmed(
        self, pairs: DataFrame, sketches: DataFrame, texts: DataFrame
    ) -> DataFrame:
        hot_keys = find_hot_keys(
            pairs.selectExpr("explode(array(a, b)) AS doc_id"), ["doc_id"]
        )

        def join_both_sides(pairs: DataFrame, df: DataFrame) -> DataFrame:
            for side, other_side in ("ab", "ba"):
                col_names = [
                    side if name == "doc_id" else f"{name}_{side}"
                    for name in df.columns
                ]
                pairs = salted_join(
                    pairs, df.toDF(*col_names), [side], other_side, hot=hot_keys
                )
            return pairs

        is_plausible = self.similarity.is_plausible(
            ("registers_a", "registers_b"), ("size_a", "size_b")
        )
        candidates = (
            join_both_sides(pairs, sketches).filter(is_plausible).select("a", "b")
        )
        is_similar = self.similarity.holds("text_a", "text_b")
        return join_both_sides(candidates, texts).filter(is_similar).select("a", "b")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.toDF("a", "b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return ordered.filter("a != b").distinct()

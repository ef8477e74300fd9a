"""Identify a text's language by cross-parsing it against a reference text for each language.

The text is split into the longest phrases that occur in a language's reference. Each phrase costs
the bits needed to encode its location there, which makes references of different sizes comparable.
The language with the lowest total cost is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.llm.batches import (
    SLICE_BYTES,
    flatten_bytes,
    sanitize_text,
    make_sliced_udf,
    make_struct_array,
)
from holdshort.llm.suffix_automaton import CrossParser, build_suffix_automaton
from holdshort.operators.joins import Lookup
from holdshort.operators.ordering import top_per_group

UNDETERMINED = "und"

_PASSAGE_PATTERN = r".{1,128}(?= )|.{1,128}"
_PHRASE_LENGTH_BITS = 8
_SAMPLES_PER_STRATUM = 4


def _normalize_text(text_column: str) -> Column:
    """Lowercase the text, collapse each run of non-letters to one space, and pad with spaces."""
    words = F.regexp_replace(sanitize_text(text_column), r"[^\p{L}\p{M}]+", " ")
    return F.concat(F.lit(" "), F.trim(F.lower(words)), F.lit(" "))


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")


def _sample_per_language(df: DataFrame, n: int) -> DataFrame:
    """Sample up to `n` distinct rows per language, stratified by the hash column `draw`.

    Stratifying avoids skew by spreading even a dominant language across many tasks.
    """
    stratum = F.pmod("draw", F.lit(max(1, n // _SAMPLES_PER_STRATUM)))
    stratified = df.distinct().withColumn("stratum", stratum)
    return top_per_group(
        stratified, ["lang", "stratum"], ["draw"], _SAMPLES_PER_STRATUM
    )[df.columns]


def _max_min_fair_share(demands: list[tuple[int, int]], capacity: int) -> int:
    """Return the max-min fair share of `capacity`, given ascending (demand, count) pairs."""
    remaining = capacity
    n_unallocated = sum(n for _, n in demands)
    for demand, n in demands:
        if demand * n_unallocated > remaining:
            return max(1, remaining // n_unallocated)
        remaining = remaining - demand * n
        n_unallocated = n_unallocated - n
    return capacity


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier storing each language's reference text length and suffix automaton."""

    references: dict[str, tuple[int, np.ndarray]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        texts_per_language: int = 1000,
        reference_bytes: int = 64_000,
        total_bytes: int = 2**22,
    ) -> "LanguageModel":
        """Fit on the (text, lang) rows that have a non-null language and at least one letter.

        Each reference is `reference_bytes` of passages sampled from `texts_per_language` random
        distinct texts, so neither duplicates nor one long text can dominate it. `total_bytes` caps
        the model size: if the combined references exceed it, only the longest are truncated.
        """
        valid_examples = examples.filter(
            F.col("lang").isNotNull() & _has_letter("text")
        )
        valid_examples = valid_examples.select(
            "lang", "text", F.xxhash64("text").alias("draw")
        )
        sampled_keys = Lookup.of(
            _sample_per_language(valid_examples.drop("text"), texts_per_language)
        )
        all_passages = F.regexp_extract_all(
            _normalize_text("text"), F.lit(_PASSAGE_PATTERN), 0
        )
        passages = (
            sampled_keys.attach(valid_examples, ["lang", "draw"], "text", "left_semi")
            .distinct()
            .select("lang", F.explode(all_passages).alias("passage"))
            .withColumn("draw", F.xxhash64("passage"))
        )
        passages = checkpoint(_sample_per_language(passages, reference_bytes // 64))
        by_language = passages.groupBy("lang")
        usable_bytes = F.least(F.sum(F.octet_length("passage")), F.lit(reference_bytes))
        demands = (
            by_language.agg(usable_bytes.alias("n_bytes")).groupBy("n_bytes").count()
        )
        max_bytes = min(
            reference_bytes, _max_min_fair_share(sorted(demands.collect()), total_bytes)
        )

        def build_reference(group: pa.Table) -> pa.Table:
            reference = "".join(group.sort_by("draw")["passage"].to_pylist()).encode()[
                :max_bytes
            ]
            values = (
                group["lang"][0],
                len(reference),
                build_suffix_automaton(reference).tobytes(),
            )
            return pa.table(
                [[value] for value in values], names=["lang", "size", "automaton"]
            )

        automata = by_language.applyInArrow(
            build_reference, "lang string, size long, automaton binary"
        )
        return cls(
            {
                lang: (size, np.frombuffer(automaton, np.int32).reshape(-1, 3))
                for lang, size, automaton in sorted(automata.collect())
            }
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add lang_pred, score (the prediction's normalised likelihood, 0 to 1) and bits_per_byte.

        Null texts and texts without letters get 'und' with a score of 0, as do all texts if the
        model has no languages. Long texts are not truncated, and ties are broken by language name.
        All rows are preserved, including duplicates, and empty input gives empty output. No shuffle
        is required. Existing columns with the same names as the output columns are overwritten.
        """
        references = docs.sparkSession.sparkContext.broadcast(self.references)

        def identify(texts: pa.Array) -> pa.Array:
            return _identify_batch(texts, references.value)

        result_schema = "lang_pred string, score double, bits_per_byte double"
        normalized_text = F.when(
            _has_letter("text"), _normalize_text("text")
        ).otherwise("")
        prediction = make_sliced_udf(lambda: identify, result_schema, 4 * SLICE_BYTES)(
            normalized_text
        )
        output_columns = "lang_pred", "score", "bits_per_byte"
        return docs.withColumns({name: prediction[name] for name in output_columns})


def _identify_batch(
    texts: pa.Array, references: dict[str, tuple[int, np.ndarray]]
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    is_undetermined = (n_bytes == 0) | (not references)
    references = references or {UNDETERMINED: (1, build_suffix_automaton(b""))}

    parser = CrossParser(data, offsets)
    phrase_bits = (
        np.log2([size for size, _ in references.values()]) + _PHRASE_LENGTH_BITS
    )
    bits = (
        np.transpose(
            [parser.n_phrases(automaton) for _, automaton in references.values()]
        )
        * phrase_bits
    )
    min_bits = bits.min(axis=1)
    # Each extra phrase relative to the best language reduces the likelihood by a factor of e.
    confidence = 1 / np.exp((min_bits[:, None] - bits) / phrase_bits.mean()).sum(axis=1)
    predictions = np.array(list(references), object)[bits.argmin(axis=1)]
    return make_struct_array(
        lang_pred=pa.array(
            np.where(is_undetermined, UNDETERMINED, predictions), pa.string()
        ),
        score=np.where(is_undetermined, 0.0, confidence),
        bits_per_byte=pa.array(min_bits / np.maximum(n_bytes, 1), mask=is_undetermined),
    )

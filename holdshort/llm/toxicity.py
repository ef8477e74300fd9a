"""Score document toxicity by matching clauses against a weighted finite-state grammar.

Training on labelled documents learns the insult lexicon, the grammar's arc weights, and a logistic
mapping from the total weight of a text's matched clauses to a probability.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.llm.batches import sanitize_text, make_sliced_udf, make_struct_array
from holdshort.llm.labelled import MAX_LABELS, join_labelled_texts
from holdshort.llm.lexicon import LEXICON_WORDS, has_stem, learn_insults, tokenize_texts
from holdshort.llm.transducers import (
    AIMED_THREAT,
    END,
    INSULT,
    SUSPECT,
    THREAT,
    WORD,
    ClauseGrammar,
)
from holdshort.operators.blocks import to_list_array
from holdshort.operators.joins import DEFAULT_BROADCAST_LIMIT

DEFAULT_THRESHOLD = 0.3

# Prior precisions (L2 penalties) pulling the coefficients and log arc weights to initial values.
_CURVE_PRECISION, _ARC_PRECISION = 0.25, 4.0
_ANCHOR_CLASSES = (INSULT, SUSPECT, THREAT, AIMED_THREAT)
_MAX_NEWTON_STEPS = 200
_MATCHES_SCHEMA = (
    "n_tokens long, n_clauses long, clause_weight double, pattern_counts array<double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A word-class lexicon, a clause grammar, and a logistic model over the grammar's matches.

    `coefficients` holds the intercept and the slopes for log(1 + weight) and for the same feature
    with weight normalized per 100 tokens. Before training, a single plain insult exceeds the
    default threshold and a negated one does not. An out-of-lexicon word that starts with one of
    the `stems` is treated as a suspected insult.
    """

    lexicon: Mapping[str, int] = field(default_factory=lambda: LEXICON_WORDS)
    grammar: ClauseGrammar = ClauseGrammar()
    coefficients: tuple[float, float, float] = (-3.0, 4.0, 0.0)
    stems: frozenset[str] = frozenset()

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        min_precision: float = 0.7,
        max_lexicon_bytes: int = DEFAULT_BROADCAST_LIMIT,
        max_labels: int = MAX_LABELS,
    ) -> "ToxicityModel":
        """Return a copy fitted to the `docs` (doc_id, text) with a 0/1 `toxic` value in `labels`.

        Uses at most about `max_labels` documents. All learned insults are added to the lexicon,
        whose size is checked because it is sent to every task. With no labels, the model is
        unchanged.
        """
        labelled = join_labelled_texts(docs, labels, "toxic", max_labels)
        examples = checkpoint(labelled.withColumn("text", sanitize_text("text")))
        words, stems = learn_insults(examples, min_precision, max_lexicon_bytes)
        model = replace(
            self, lexicon={**words, **self.lexicon}, stems=self.stems | stems
        )

        matched = examples.select("label", model._matches().alias("matches"))
        counts = F.transform("matches.pattern_counts", lambda n: F.round(n, 1))
        log_length = F.round(F.log1p(F.col("matches.n_tokens") / 100), 1)
        bins = sorted(matched.groupBy(counts, log_length, "label").count().collect())
        return _fit_model(model, *map(np.array, zip(*bins))) if bins else model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add score (0 to 1), n_clauses (matched clause count) and their total clause_weight.

        Null or empty text scores like any text with no matches, and long text is not truncated.
        All rows are preserved, including duplicates, and empty input gives empty output. Does not
        shuffle. Existing columns with the same names are overwritten.
        """
        matches = self._matches()
        match_columns = {name: matches[name] for name in ("n_clauses", "clause_weight")}
        return docs.withColumns({"score": self._probability(matches), **match_columns})

    def drop_toxic(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Keep rows with no matched clause or a score below `threshold`. Columns are unchanged."""
        matches = self._matches()
        return docs.filter(
            (matches["n_clauses"] == 0) | (self._probability(matches) < threshold)
        )

    def _probability(self, matches: Column) -> Column:
        intercept, *slopes = self.coefficients
        log_odds = intercept + sum(
            slope * x for slope, x in zip(slopes, _compute_match_features(matches))
        )
        return 1 / (1 + F.exp(-log_odds))

    def _matches(self) -> Column:
        scorer = self.grammar.compile()
        words = pa.array(self.lexicon, pa.string())
        word_classes = np.array([*self.lexicon.values(), WORD], np.uint8)
        stems = sorted(self.stems)

        def match_clauses(texts: pa.Array) -> pa.Array:
            tokens = tokenize_texts(texts)
            lexicon_indices = (
                pc.index_in(tokens.distinct, words).fill_null(-1).to_numpy()
            )
            is_suspect = (lexicon_indices < 0) & has_stem(tokens.distinct, stems)
            symbols = np.where(is_suspect, SUSPECT, word_classes[lexicon_indices])[
                tokens.codes
            ]
            is_boundary = np.append(symbols == END, True)
            is_boundary[tokens.offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            # Only a clause with an insult or a violent verb can match.
            anchors = np.flatnonzero(np.isin(symbols, _ANCHOR_CLASSES, kind="sort"))
            clause_indices = np.unique(boundaries.searchsorted(anchors, side="right"))
            starts = boundaries[clause_indices - 1]
            ends = boundaries[clause_indices]
            doc_indices = tokens.offsets.searchsorted(starts, side="right") - 1
            counts = np.zeros((len(texts), len(scorer.patterns)))
            n_clauses = np.zeros(len(texts))
            for doc_index, start, end in zip(doc_indices, starts, ends):
                pattern_ids, scale = scorer.matches(symbols[start:end].data)
                n_clauses[doc_index] += bool(pattern_ids)
                for pattern_id in pattern_ids:
                    counts[doc_index, pattern_id] += scale
            return make_struct_array(
                n_tokens=np.diff(tokens.offsets),
                n_clauses=n_clauses.astype(np.int64),
                clause_weight=(counts * scorer.weights).sum(axis=1),
                pattern_counts=to_list_array(
                    np.full(len(texts), counts.shape[1]), counts.ravel()
                ),
            )

        return make_sliced_udf(lambda: match_clauses, _MATCHES_SCHEMA)(
            sanitize_text("text")
        )


def _compute_match_features(matches: Column) -> tuple[Column, Column]:
    weight = matches["clause_weight"]
    return F.log1p(weight), F.log1p(100 * weight / (100 + matches["n_tokens"]))


def _fit_model(
    model: ToxicityModel,
    pattern_counts: np.ndarray,
    log_length: np.ndarray,
    labels: np.ndarray,
    n_docs: np.ndarray,
) -> ToxicityModel:
    """Fit the logistic coefficients and arc weights by regularized maximum likelihood.

    Each input row represents `n_docs` documents with the same pattern counts, length and label.
    Parameters are regularized towards their values in `model`. The plain insult weight is fixed as
    the unit of scale, and weights that no labelled document uses are unchanged.
    """
    scorer = model.grammar.compile()
    length_norm = np.exp(-log_length)
    names = sorted(set().union(*scorer.patterns) - {"insult_weight"})
    mask = np.array(
        [[name in pattern for name in names] for pattern in scorer.patterns], float
    )
    precision = np.repeat([_CURVE_PRECISION, _ARC_PRECISION], [3, len(names)])
    deltas = np.zeros(len(precision))
    for _ in range(_MAX_NEWTON_STEPS):
        coefs = model.coefficients + deltas[:3]
        contributions = pattern_counts * scorer.weights
        contributions *= np.exp(mask @ deltas[3:])
        weight = contributions.sum(axis=1)
        x = np.column_stack(
            [np.ones(len(n_docs)), np.log1p(weight), np.log1p(weight * length_norm)]
        )
        p = (1 + np.tanh(x @ coefs / 2)) / 2
        slope = coefs[1] / (1 + weight) + coefs[2] * length_norm / (
            1 + weight * length_norm
        )
        x = np.column_stack([x, slope[:, None] * (contributions @ mask)])
        gradient = x.T @ (n_docs * (p - labels)) + precision * deltas
        step = np.linalg.solve(
            x.T * (n_docs * p * (1 - p)) @ x + np.diag(precision), gradient
        )
        # Damp the step: the quadratic approximation only holds for log-odds changes up to about 1.
        deltas -= step / np.abs(x @ step).max(initial=1.0)
        if np.abs(step).max() < 1e-9:
            break
    weights = {
        k: getattr(model.grammar, k) * math.exp(d) for k, d in zip(names, deltas[3:])
    }
    coefs = tuple((model.coefficients + deltas[:3]).tolist())
    return replace(model, grammar=replace(model.grammar, **weights), coefficients=coefs)

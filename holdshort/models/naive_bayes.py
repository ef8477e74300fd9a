"""Gaussian naive Bayes with tunable variance smoothing, which MLlib's version lacks.

One aggregation computes the moments for every fold and label. Each model's parameters are derived
from those, so a full cross-validated search takes one pass to fit and one to score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdshort.functions.probability import flush_to_zero
from holdshort.functions.scalars import quoted
from holdshort.models.base import (
    ALL_ROWS,
    Models,
    Setting,
    TrainingSet,
    fold_parameters_sql,
    training_bit,
    with_prediction,
)
from holdshort.sources.versions import Version

MIN_SCORE = 1e-12


@dataclass(frozen=True)
class Smoothing(Setting):
    """Variance smoothing: adds 10^exponent times the largest feature variance to every variance."""

    exponent: int = -9

    def __str__(self) -> str:
        return f"1e{self.exponent}"


NAIVE_BAYES_GRID = Smoothing.grid(exponent=range(-9, -4))


def _pool_moments(groups: Sequence[Row]) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and population variances of the combined groups."""
    sizes = [group.n for group in groups]
    means = np.array([group.means for group in groups], dtype=float)
    variances = np.array([group.variances for group in groups], dtype=float)
    mean = means[0] + np.average(means - means[0], axis=0, weights=sizes)
    return (
        sum(sizes),
        mean,
        np.average(variances + (means - mean) ** 2, axis=0, weights=sizes),
    )


def _compute_log_odds_coefficients(
    groups: Sequence[Row], smoothing: Smoothing, n_features: int
) -> list[float | None]:
    """Express the log odds as a constant plus (a u + b) u for each feature x, where u = x - m.

    Returns the constant, then m, a and b for each feature; all None if no model can be fitted.
    Using the lower-variance class's mean as m stops a tiny variance amplifying rounding errors.
    """
    by_label = [[group for group in groups if group.label == label] for label in (0, 1)]
    largest_variance = _pool_moments(groups)[2].max(initial=0) if all(by_label) else 0
    if not largest_variance > 0:
        return [None] * (1 + 3 * n_features)
    (n0, mean0, variance0), (n1, mean1, variance1) = map(_pool_moments, by_label)
    epsilon = 10.0**smoothing.exponent * largest_variance
    v0, v1 = variance0 + epsilon, variance1 + epsilon
    m = np.where(v0 < v1, mean0, mean1)
    const = np.log(v0 / v1) + (m - mean0) ** 2 / v0 - (m - mean1) ** 2 / v1
    a = (1 / v0 - 1 / v1) / 2
    b = (m - mean0) / v0 - (m - mean1) / v1
    return [
        float(np.log(n1 / n0) + const.sum() / 2),
        *np.column_stack([m, a, b]).ravel().tolist(),
    ]


@dataclass(frozen=True)
class NaiveBayes(Models):
    """Fitted Gaussian naive Bayes models.

    Scores are null unless the training data has both labels and a non-constant feature.
    """

    predicts_cheaply = True

    features: Sequence[str]
    parameters: Mapping[int, Sequence[Sequence[float | None]]]

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        settings: Sequence[Smoothing],
        folds: Sequence[int] = (ALL_ROWS,),
    ) -> Self:
        names = list(map(quoted, data.features))
        moments_df = data.rows.groupBy("trains", "label").agg(
            F.expr("count(*) AS n"),
            F.expr(f"array({', '.join(f'avg({name})' for name in names)}) AS means"),
            F.expr(
                f"array({', '.join(f'var_pop({name})' for name in names)}) AS variances"
            ),
        )
        groups = sorted(moments_df.collect())
        parameters = {}
        for fold in folds:
            train_groups = [
                group for group in groups if group.trains & training_bit(fold)
            ]
            parameters[fold] = [
                _compute_log_odds_coefficients(train_groups, setting, len(names))
                for setting in settings
            ]
        return cls(data.features, parameters)

    def predict(self, rows: DataFrame) -> DataFrame:
        names = [
            "constant",
            *(f"{coef}{i}" for i in range(len(self.features)) for coef in "mab"),
        ]
        params_sql = f"posexplode({fold_parameters_sql(names, self.parameters)}) AS (setting_no, _p)"
        terms = "".join(
            f" + (_p.a{i} * ({name} - _p.m{i}) + _p.b{i}) * ({name} - _p.m{i})"
            for i, name in enumerate(map(quoted, self.features))
        )
        score = F.expr(f"1 / (1 + exp(-(_p.constant{terms}))) AS score")
        scored_df = rows.selectExpr("*", params_sql).select(
            *rows.columns, "setting_no", score
        )
        flushed_df = scored_df.withColumn(
            "score", F.expr(flush_to_zero("score", MIN_SCORE))
        )
        return with_prediction(flushed_df)

    def save(self, version: Version, name: str) -> None:
        version.notes[name] = {
            "features": self.features,
            "folds": list(self.parameters.items()),
        }

    @classmethod
    def load(cls, version: Version, name: str) -> Self:
        metadata = version.notes[name]
        return cls(metadata["features"], dict(metadata["folds"]))

"""k-nearest neighbours classification."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.models.base import ALL_ROWS, Models, Setting, TrainingSet
from holdshort.operators.neighbors import (
    METRIC_POWERS,
    WEIGHTINGS,
    nearest_neighbors,
    predict_by_vote,
)
from holdshort.sources.versions import Version


@dataclass(frozen=True)
class NeighborParams(Setting):
    """k-NN hyperparameters. `slack` enables approximate search; see `nearest_neighbors`."""

    metric: str = "euclidean"
    k: int = 5
    weighting: str = "uniform"
    slack: float = field(default=0.0, repr=False)

    @property
    def batch_share(self) -> float:
        return 1 / 64


NEIGHBOR_GRID = NeighborParams.grid(
    metric=list(METRIC_POWERS), k=(3, 5, 7, 9, 11, 13, 15), weighting=WEIGHTINGS
)


@dataclass(frozen=True)
class NearestNeighbors(Models):
    """k-NN models. One neighbour join at the largest k is reused for each fold, k and weighting."""

    # The join materialises its neighbour lists, so only the votes are recomputed.
    predicts_cheaply = True

    features: Sequence[str]
    settings: Sequence[NeighborParams]
    training_rows: DataFrame

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        settings: Sequence[NeighborParams],
        folds: Sequence[int] = (ALL_ROWS,),
    ) -> Self:
        return cls(data.features, settings, data.rows_training(folds).drop("fold"))

    def predict(self, rows: DataFrame) -> DataFrame:
        neighbors_df = nearest_neighbors(
            rows.selectExpr("*", "shiftleft(1, fold + 1) AS trains"),
            self.training_rows,
            self.features,
            k=max(setting.k for setting in self.settings),
            carry=["row_id", "label"],
            metrics=sorted({setting.metric for setting in self.settings}),
            mask="trains",
            slack=min(setting.slack for setting in self.settings),
        )
        vote_params = [
            (setting.metric, setting.k, setting.weighting) for setting in self.settings
        ]
        return predict_by_vote(neighbors_df, "label", vote_params).select(
            *rows.columns, F.col("ballot_no").alias("setting_no"), "score", "prediction"
        )

    def save(self, version: Version, name: str) -> None:
        version.write(name, self.training_rows)
        version.notes[name] = {
            "features": self.features,
            "settings": [*map(asdict, self.settings)],
        }

    @classmethod
    def load(cls, version: Version, name: str) -> Self:
        metadata = version.notes[name]
        settings = [NeighborParams(**setting) for setting in metadata["settings"]]
        return cls(metadata["features"], settings, version.read(name))

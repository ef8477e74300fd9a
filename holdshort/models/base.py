"""Training set and fitted-model interface shared by all classifier families."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import cached_property, reduce
from itertools import product
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import MaterializeFn, checkpoint
from holdshort.functions.scalars import (
    DEFAULT_SEED,
    is_finite,
    quoted,
    seeded_uniform,
    sql_double,
)
from holdshort.operators.blocks import to_list_array, to_matrix
from holdshort.operators.folds import N_FOLDS, shuffled_folds
from holdshort.operators.metrics import confusion_counts
from holdshort.operators.ordering import NumberedRows
from holdshort.operators.oversampling import generate_synthetic_rows
from holdshort.sources.versions import Version

# Models are keyed by their held-out fold. This sentinel identifies the model trained on all rows.
ALL_ROWS = -1


def training_bit(fold: int) -> int:
    """Return the `trains` bit that marks the training rows of the model holding out `fold`."""
    return 1 << (fold + 1)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data with row_id, a 0/1 label, fold, `trains` and finite features.

    `trains` is a bitmask of the models that train on the row. It lets all folds share one copy of
    the data, and lets a synthetic row, which has no fold, belong to a single model. Features in
    `n_levels` are zero-based category indices, which only tree models support. If features were
    preprocessed per fold, `final` holds the data preprocessed for the model trained on all rows.
    """

    rows: DataFrame
    features: Sequence[str]
    n_folds: int = N_FOLDS
    n_levels: Mapping[str, int] = field(default_factory=dict)
    final: "TrainingSet | None" = None

    @classmethod
    def refitted(
        cls,
        matrices: Sequence[DataFrame],
        n_features: int,
        final: "TrainingSet | None" = None,
        materialize: MaterializeFn = checkpoint,
    ) -> "TrainingSet":
        """Build a training set from feature matrices preprocessed separately for each fold.

        Matrix i holds every row's id, label and fold, followed by up to `n_features` features whose
        preprocessing was fitted without fold i. Features are renamed x0, x1, ... and zero-padded.
        """
        names = tuple(f"x{i}" for i in range(n_features))
        fold_dfs = []
        for fold, matrix in enumerate(matrices):
            fold_features = names[: len(matrix.columns) - 3]
            fold_dfs.append(
                matrix.toDF("row_id", "label", "fold", *fold_features).selectExpr(
                    "row_id",
                    "label",
                    *(
                        name if name in fold_features else f"0D AS {name}"
                        for name in names
                    ),
                    f"IF(fold = {fold}, fold, NULL) AS fold",
                    f"IF(fold = {fold}, {training_bit(ALL_ROWS)}, {training_bit(fold)}) AS trains",
                )
            )
        return cls(
            materialize(reduce(DataFrame.union, fold_dfs)),
            names,
            len(matrices),
            final=final,
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        id_column: str,
        label_column: str,
        assign_folds: Callable[..., NumberedRows] = shuffled_folds,
        n_folds: int = N_FOLDS,
    ) -> "TrainingSet":
        """Assign labelled rows to cross-validation folds and materialize them."""
        if not 2 <= n_folds <= 30:
            raise ValueError("Use between 2 and 30 folds.")
        labelled = cls.whole(df, features, id_column, label_column).rows.drop(
            "fold", "trains"
        )
        with_folds, _ = assign_folds(labelled, "row_id", "label", n_folds)
        trains = f"{training_bit(n_folds) - 1} - shiftleft(2, fold) AS trains"
        return cls(with_folds.selectExpr("*", trains), tuple(features), n_folds)

    @classmethod
    def whole(
        cls, df: DataFrame, features: Sequence[str], id_column: str, label_column: str
    ) -> "TrainingSet":
        """Build a training set without folds, avoiding a sort when models train on all rows."""
        labelled = df.selectExpr(
            f"{quoted(id_column)} AS row_id",
            f"int({quoted(label_column)}) AS label",
            *map(quoted, features),
            f"{ALL_ROWS} AS fold",
            f"{training_bit(ALL_ROWS)} AS trains",
        )
        return cls(labelled, tuple(features), n_folds=0)

    @property
    def n_rows(self) -> int:
        """The row count, including synthetic rows."""
        return sum(n for *_, n in self._counts)

    @property
    def folds(self) -> range:
        """The fold indices."""
        return range(self.n_folds)

    @property
    def real_rows(self) -> DataFrame:
        """The rows to score, excluding synthetic rows."""
        return self.rows.filter("fold IS NOT NULL").drop("trains")

    def fixed_part_count(self, min_rows: int) -> int:
        """Return a cluster-independent partition count for learners sensitive to partitioning."""
        return max(
            min(8, math.ceil(self.n_rows / min_rows)),
            math.ceil(self.n_rows / 500_000),
            1,
        )

    def rows_training(self, folds: Sequence[int]) -> DataFrame:
        """Return the rows used to train any of the models holding out `folds`."""
        return self.rows.filter(f"trains & {sum(map(training_bit, folds))} != 0")

    def distinct_training(self, folds: Sequence[int]) -> DataFrame:
        """Deduplicate `rows_training`, recording each row's frequency in `copies`.

        Flight services recur, so the result grows far more slowly than the source table.
        """
        masked_trains = F.expr(f"trains & {sum(map(training_bit, folds))} AS trains")
        groups = self.rows_training(folds).groupBy(
            "label", masked_trains, *self.features
        )
        return groups.agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))

    def training_points(
        self, folds: Sequence[int]
    ) -> tuple[DataFrame, list[tuple[int, int]]]:
        """Return the distinct feature vectors of `rows_training` and its (label, trains) groups.

        The features are followed by one column per group, counting its rows with that vector.
        """
        bits = sum(map(training_bit, folds))
        groups = sorted(
            {(label, mask & bits) for mask, label, _ in self._counts if mask & bits}
        )
        count_exprs = [
            F.expr(
                f"count_if(label = {label} AND trains & {bits} = {trains}) AS _copies{i}"
            )
            for i, (label, trains) in enumerate(groups)
        ]
        return (
            self.rows_training(folds).groupBy(*self.features).agg(*count_exprs),
            groups,
        )

    def class_sizes(self, fold: int = ALL_ROWS) -> list[int]:
        """Return the training row counts for labels 0 and 1 when `fold` is held out."""
        sizes = [0, 0]
        for trains, label, n in self._counts:
            sizes[label] += n if trains & training_bit(fold) else 0
        return sizes

    def samples(self, folds: Sequence[int], size: int) -> dict[int, np.ndarray]:
        """Return a deterministic sample of about `size` or more training rows per held-out fold."""
        with_random = self.rows_training(folds).select(
            seeded_uniform("model sample", DEFAULT_SEED, "row_id").alias("_draw"),
            "trains",
            *self.features,
        )
        fraction = size / max(min(sum(self.class_sizes(fold)) for fold in folds), 1)
        table = with_random.filter(F.col("_draw") < fraction).toArrow().sort_by("_draw")
        x = to_matrix(table.columns[2:])
        trains = table["trains"].to_numpy()
        return {fold: x[trains & training_bit(fold) != 0] for fold in folds}

    def halved(self, folds: Sequence[int]) -> "TrainingSet":
        """Create inner folds: models 2i and 2i + 1 each get half the training rows for `folds[i]`."""
        bits = [
            f"IF(trains & {training_bit(f)} != 0, {4**i}, 0)"
            for i, f in enumerate(folds)
        ]
        in_first_half = seeded_uniform("inner fold", DEFAULT_SEED, "row_id") < 0.5
        trains = F.expr(" + ".join(bits)) * F.when(
            in_first_half, training_bit(0)
        ).otherwise(training_bit(1))
        return replace(
            self, rows=self.rows.withColumn("trains", trains), n_folds=2 * len(folds)
        )

    def balanced(self, folds: Sequence[int]) -> "TrainingSet":
        """Oversample the minority class separately for each model holding out one of `folds`."""
        sizes = {training_bit(fold): self.class_sizes(fold) for fold in folds}
        synthetic = generate_synthetic_rows(self.rows, self.features, sizes).select(
            F.xxhash64("trains", "synthetic_no").alias("row_id"),
            "label",
            "trains",
            *self.features,
        )
        return replace(
            self,
            rows=self.rows.unionByName(checkpoint(synthetic), allowMissingColumns=True),
        )

    @cached_property
    def _counts(self) -> list:
        finite_count = F.count_if(is_finite("label", *self.features))
        counts = (
            self.rows.groupBy("trains", "label")
            .agg(F.count("*"), finite_count)
            .collect()
        )
        if any(n_finite < n for *_, n, n_finite in counts):
            raise ValueError(
                "Features must be finite. Is a whole input column missing?"
            )
        return [row[:3] for row in counts]


@dataclass(frozen=True)
class Setting:
    """One hyperparameter setting. Each model family defines its own subclass."""

    @classmethod
    def grid(cls, **choices: Sequence) -> list[Self]:
        """Return the Cartesian product of `choices`, with the last parameter varying fastest."""
        return [
            cls(**dict(zip(choices, values))) for values in product(*choices.values())
        ]

    @property
    def batch_share(self) -> float:
        """The fraction of a search batch's capacity that this setting uses."""
        return 1 / 8

    def __str__(self) -> str:
        repr_fields = [field.name for field in fields(self) if field.repr]
        return ", ".join(f"{name}={getattr(self, name)}" for name in repr_fields)


class Models(ABC):
    """Fitted models of one family, one per hyperparameter setting and held-out fold."""

    # Whether recomputing predictions is cheaper than materializing them.
    predicts_cheaply: ClassVar[bool] = False

    @classmethod
    @abstractmethod
    def fit(
        cls,
        data: TrainingSet,
        settings: Sequence[Setting],
        folds: Sequence[int] = (ALL_ROWS,),
    ) -> Self:
        """Fit every setting once for each of the held-out `folds`."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add setting_no, score and prediction using the models that hold out each row's `fold`."""

    @abstractmethod
    def save(self, version: Version, name: str) -> None:
        """Save the models to `version`."""

    @classmethod
    @abstractmethod
    def load(cls, version: Version, name: str) -> Self:
        """Load the models written by `save`."""

    def calibrated(self, data: TrainingSet, setting_no: int) -> Self:
        """Calibrate one setting's scores. A no-op by default, as most are already probabilities."""
        return self

    def training_counts(self, data: TrainingSet) -> DataFrame:
        """Return confusion counts on each model's training rows, by setting_no and fold."""
        predictions = self.predict(training_rows_by_fold(data, data.folds))
        return confusion_counts(predictions, ["setting_no", "fold"])

    def predict_with(self, df: DataFrame, fold: int = ALL_ROWS) -> DataFrame:
        """Score all rows with the model that holds out `fold`. Assumes a single setting."""
        with_fold = df.withColumnRenamed("fold", "_own_fold").withColumn(
            "fold", F.lit(fold)
        )
        predictions = self.predict(with_fold).drop("fold", "setting_no")
        return predictions.withColumnRenamed("_own_fold", "fold")


def training_rows_by_fold(data: TrainingSet, folds: Sequence[int]) -> DataFrame:
    """Emit each row once per model trained on it, with `fold` set to that model's held-out fold."""
    exploded = data.rows.withColumn("fold", F.explode(F.lit(list(folds))))
    return exploded.filter("trains & shiftleft(1, fold + 1) != 0").drop("trains")


def fold_parameters_sql(
    names: Sequence[str], by_fold: Mapping[int, Sequence[Sequence]]
) -> str:
    """Build SQL that looks up a row's parameters by `fold`, as an array of one struct per setting."""

    def to_struct(values: Sequence[float | None]) -> str:
        return f"struct({', '.join(f'{sql_double(v)} AS {n}' for n, v in zip(names, values))})"

    entries = [
        f"{fold}, array({', '.join(map(to_struct, rows))})"
        for fold, rows in by_fold.items()
    ]
    return f"map({', '.join(entries)})[fold]"


def with_outputs(
    df: DataFrame,
    features: Sequence[str],
    predict_fn: Callable[[int, np.ndarray], np.ndarray],
    n_settings: int,
    name: str = "score",
) -> DataFrame:
    """Add setting_no and `name` by exploding `predict_fn(fold, x)`, a rows-by-settings matrix."""

    @F.arrow_udf("array<double>")
    def predict_batch(fold: pa.Array, *columns: pa.Array) -> pa.Array:
        x, folds = to_matrix(columns), fold.to_numpy()
        outputs = np.empty((len(x), n_settings))
        for held_out in np.unique(folds):
            outputs[folds == held_out] = predict_fn(int(held_out), x[folds == held_out])
        return to_list_array(np.full(len(x), n_settings), outputs.ravel())

    return df.select(
        "*", F.posexplode(predict_batch("fold", *features)).alias("setting_no", name)
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a binary `prediction` column that is 1 where score > 0.5."""
    return scored_df.selectExpr("*", "int(score > 0.5) AS prediction")

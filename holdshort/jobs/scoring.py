"""Train a delay model, save it with its preprocessing, and score flights with the saved model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdshort.cluster import run_concurrently
from holdshort.features.engineered import (
    CORE_FEATURES,
    Preparation,
    build_core_feature_matrix,
)
from holdshort.features.plain import LevelNumbers
from holdshort.functions.scalars import is_binary
from holdshort.jobs.load import FlightSource, read_flights
from holdshort.models.base import ALL_ROWS, Models, Setting, TrainingSet
from holdshort.models.boosting import BoostedTrees
from holdshort.models.knn import NearestNeighbors
from holdshort.models.mllib import MLlibModels
from holdshort.models.naive_bayes import NaiveBayes, Smoothing
from holdshort.models.network import NetworkSetting, NeuralNetworks
from holdshort.models.search import TooFewRows
from holdshort.models.svm import SupportVectorMachines, SvmSetting
from holdshort.models.tree_nodes import ForestSetting
from holdshort.models.trees import Trees
from holdshort.operators.calibration import fit_platt_calibration
from holdshort.operators.folds import N_FOLDS, shuffled_folds
from holdshort.sources.tables import LABEL, ROW_ID
from holdshort.sources.versions import Version, VersionedFolder

# Models that are trained on the core features without a hyperparameter search.
MODEL_PRESETS: dict[str, tuple[type[Models], Setting]] = {
    "random_forest": (Trees, ForestSetting(n_trees=100, max_depth=10)),
    "naive_bayes": (NaiveBayes, Smoothing()),
}

_MODEL_FAMILIES = {
    family.__name__: family
    for family in (
        BoostedTrees,
        MLlibModels,
        NaiveBayes,
        NearestNeighbors,
        NeuralNetworks,
        SupportVectorMachines,
        Trees,
    )
}


def save_model(version: Version, name: str, model: Models) -> None:
    """Save a model fitted on all rows so that `DelayModel.load` can load it by `name`."""
    model.save(version, f"{name}/model")
    version.notes.setdefault("families", {})[name] = type(model).__name__


@dataclass(frozen=True)
class DelayModel:
    """A fitted preprocessor and classifier for scoring raw flight records."""

    preparation: Preparation | LevelNumbers
    classifier: Models

    @classmethod
    def fit(cls, flights: DataFrame, name: str) -> "DelayModel":
        """Fit one of the `MODEL_PRESETS` on all labelled flights."""
        family, setting = MODEL_PRESETS[name]
        features_df, preprocessor = build_core_feature_matrix(flights)
        train_set = TrainingSet.whole(features_df, CORE_FEATURES, ROW_ID, LABEL)
        return cls(preprocessor, family.fit(train_set, [setting]))

    @classmethod
    def load(
        cls, spark: SparkSession, model_folder: str, name: str | None = None
    ) -> "DelayModel":
        """Load a training job's latest model. `name` is required if the job saved several."""
        version = VersionedFolder(spark, model_folder).latest()
        families = version.notes["families"]
        if name is None and len(families) == 1:
            (name,) = families
        if name not in families:
            raise ValueError(
                f"Name one of the models in {model_folder}: {sorted(families)}."
            )
        classifier = _MODEL_FAMILIES[families[name]].load(version, f"{name}/model")
        preprocessor_cls = LevelNumbers if "levels" in version.tables else Preparation
        return cls(preprocessor_cls.load(version), classifier)

    def score(
        self, flights: DataFrame, id_column: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return delay probabilities and predictions, allowing for nulls and unseen categories."""
        scored_df = self.classifier.predict_with(
            self.preparation.matrix(flights, id_column, keep)
        )
        output_cols = [
            name
            for name in ("margin", "score", "prediction")
            if name in scored_df.columns
        ]
        return scored_df.select(id_column, *keep, *output_cols)


def train_model(
    spark: SparkSession,
    source: FlightSource,
    model_folder: str,
    name: str = "random_forest",
) -> Version:
    """Fit one of the `MODEL_PRESETS` and save it with its imputation, encoding and scaling."""
    with VersionedFolder(spark, model_folder).publish() as version:
        model = DelayModel.fit(read_flights(version, source), name)
        model.preparation.save(version)
        save_model(version, name, model.classifier)
    return version


def train_network(
    spark: SparkSession,
    source: FlightSource,
    model_folder: str,
    setting: NetworkSetting,
) -> Version:
    """Train a neural network on all flights' core features and save it with a `weights` table."""
    with VersionedFolder(spark, model_folder).publish() as version:
        features_df, preprocessor = build_core_feature_matrix(
            read_flights(version, source)
        )
        train_set = TrainingSet.whole(features_df, CORE_FEATURES, ROW_ID, LABEL)
        if not all(train_set.class_sizes()):
            raise TooFewRows(
                f"Both labels must occur; found {train_set.class_sizes()}."
            )
        network = NeuralNetworks.fit(train_set, [setting])
        save_model(version, "neural_network", network)
        preprocessor.save(version)
        version.write("weights", network.weight_table(spark))
    return version


def train_calibrated_svm(
    spark: SparkSession,
    source: FlightSource,
    model_folder: str,
    setting: SvmSetting = SvmSetting("radial", gamma="auto"),
) -> Version:
    """Train and save an SVM with Platt scaling fitted on its out-of-fold margins.

    The margins are written to `held_out_margins`, and the sigmoid's slope and intercept to `notes`.
    """
    with VersionedFolder(spark, model_folder).publish() as version:
        features_df, preprocessor = build_core_feature_matrix(
            read_flights(version, source)
        )
        train_set = TrainingSet.of(features_df, CORE_FEATURES, ROW_ID, LABEL)
        if min(train_set.class_sizes()) < train_set.n_folds:
            raise TooFewRows(
                f"Each label needs {train_set.n_folds} rows; found {train_set.class_sizes()}."
            )
        models = SupportVectorMachines.fit(
            train_set, [setting], [ALL_ROWS, *train_set.folds]
        )
        margins_df = models.predict(train_set.real_rows).select(
            ROW_ID, "label", "fold", "margin"
        )
        stored_df = version.write(
            "held_out_margins", margins_df.withColumnRenamed("label", LABEL)
        )

        calibration_df = stored_df.selectExpr(
            "'svm' AS model", f"{LABEL} AS label", "margin AS score"
        )
        platt = fit_platt_calibration(calibration_df, ["model"]).first()
        # Constant margins carry no signal, so fall back to the smoothed class prior.
        n_on_time, n_delayed = train_set.class_sizes()
        fallback = 0.0, math.log((n_delayed + 1) / (n_on_time + 1))
        sigmoid = version.notes["sigmoid"] = (
            (platt.slope, platt.intercept) if platt else fallback
        )
        final_model = replace(models, machines={ALL_ROWS: models.machines[ALL_ROWS]})
        save_model(version, "svm", final_model.with_sigmoid(sigmoid, ALL_ROWS))
        preprocessor.save(version)
    return version


def score_schedule(
    schedule: DataFrame, model_folder: str, output_folder: str, name: str | None = None
) -> Version:
    """Score scheduled flights with a saved model and write the `scores` table."""
    spark = schedule.sparkSession
    model = DelayModel.load(spark, model_folder, name)
    with VersionedFolder(spark, output_folder).publish() as version:
        version.write("scores", model.score(schedule, "schedule_id"))
    return version


def cross_validate_refitted(flights: DataFrame, name: str) -> DataFrame:
    """Return out-of-fold predictions for one of the `MODEL_PRESETS`.

    Imputation, encoding and scaling are refitted per fold to avoid data leakage, so the scores
    reflect expected performance on unseen flights.
    """
    folds_df, _ = shuffled_folds(flights.filter(is_binary(LABEL)), ROW_ID, LABEL)

    def fit_and_score(fold: int) -> DataFrame:
        model = DelayModel.fit(folds_df.filter(f"fold != {fold}").drop("fold"), name)
        return model.score(
            folds_df.filter(f"fold = {fold}"), ROW_ID, keep=[LABEL, "fold"]
        )

    scored_dfs = run_concurrently(
        flights.sparkSession, [partial(fit_and_score, i) for i in range(N_FOLDS)]
    )
    return reduce(DataFrame.unionByName, scored_dfs)

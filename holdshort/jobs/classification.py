"""Classification pipelines: prepare and select features, tune, cross-validate and report.

For each model, a job writes its `trials`, the best trial as `winner`, out-of-fold `predictions`,
their `metrics` and `roc_curve`, and the best model refitted on all rows as `model`. Completed
trials are also saved to `<output>/trials`, so an interrupted job skips them on restart.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import run_concurrently, create_local_df
from holdshort.features.engineered import FeatureGroups
from holdshort.features.plain import PlainFeatures
from holdshort.features.selected import (
    FULL_DEPTH_FOREST,
    N_MOST_IMPORTANT,
    N_SELECTED,
    RANKING_FOREST,
    FeatureCandidates,
)
from holdshort.features.traffic import (
    delay_rates,
    most_and_least_delayed,
    route_statistics,
)
from holdshort.functions.scalars import is_binary
from holdshort.jobs.load import FlightSource, read_flights, write_load_report
from holdshort.jobs.presets import FULL, UNPRUNED_TREE, Contender, Contenders
from holdshort.jobs.scoring import save_model
from holdshort.models.base import ALL_ROWS, TrainingSet
from holdshort.models.search import Search, cross_validate
from holdshort.models.tree_listing import NODE_SCHEMA
from holdshort.models.tree_nodes import ForestSetting, TreeSetting
from holdshort.models.trees import Trees
from holdshort.operators import selection
from holdshort.operators.folds import N_FOLDS, ordered_folds, shuffled_folds
from holdshort.operators.imputation import fill_missing
from holdshort.operators.layout import Feature
from holdshort.operators.metrics import Evaluation
from holdshort.sources.tables import LABEL, ROW_ID, rename_class_columns
from holdshort.sources.versions import Version, VersionedFolder

T = TypeVar("T")


def _fit_with_load_report(
    version: Version, flights: DataFrame, fit: Callable[[DataFrame], T]
) -> T:
    """Fit the features and write the load report concurrently."""
    actions = [
        lambda: fit(flights),
        lambda: write_load_report(version, flights, [ROW_ID]),
    ]
    return run_concurrently(version.spark, actions)[0]


def write_evaluation(version: Version, name: str, predictions: DataFrame) -> DataFrame:
    """Write held-out predictions, metrics and the ROC curve, and return the saved predictions."""
    tagged_df = predictions.select(F.lit(name).alias("model"), "*")
    saved_df = version.write(
        f"{name}/predictions", tagged_df.withColumnRenamed("label", LABEL)
    )
    scored_df = saved_df.withColumnRenamed(LABEL, "label").dropna(subset="score")
    evaluation = Evaluation(scored_df, ["model"])
    version.write_all(
        {
            f"{name}/metrics": evaluation.report,
            f"{name}/roc_curve": evaluation.roc_curve,
        }
    )
    return saved_df


def _write_tree_report(
    version: Version, name: str, tree: Trees, level_names: Mapping[str, Sequence[str]]
) -> None:
    importance_rows = tree.named_importances(level_names).items()
    importances = create_local_df(
        version.spark, importance_rows, "feature string, importance double"
    )
    nodes = rename_class_columns(tree.node_table(version.spark, level_names))
    version.write_all({f"{name}/nodes": nodes, f"{name}/importances": importances})


def _tune_and_report(
    version: Version,
    output_folder: str,
    data: TrainingSet,
    name: str,
    model_spec: Contender,
    level_names: Mapping[str, Sequence[str]] | None = None,
    report_on: TrainingSet | None = None,
) -> None:
    """Tune on the folds of `data`, then evaluate on the same folds, or on `report_on` if given."""
    trial_store = VersionedFolder(version.spark, f"{output_folder}/trials/{name}")
    search = Search(model_spec.family, data, model_spec.settings, trial_store)

    def evaluate_best() -> None:
        setting = search.best.setting
        if report_on is None:
            predictions = search.held_out_predictions()
        else:
            predictions = cross_validate(model_spec.family, report_on, setting)
        write_evaluation(
            version, name, predictions.withColumn("setting", F.lit(str(setting)))
        )

    def refit_and_save() -> None:
        model = search.refit()
        save_model(version, name, model)
        if isinstance(model, Trees) and len(model.trees) == 1:
            _write_tree_report(version, name, model, level_names or {})

    trials = search.table()
    tables = {f"{name}/trials": trials, f"{name}/winner": trials.filter("is_best")}
    run_concurrently(
        version.spark,
        [refit_and_save, evaluate_best, lambda: version.write_all(tables)],
    )


def write_importances(
    version: Version, candidates: FeatureCandidates, k: int | None
) -> DataFrame:
    """Write the most important and the selected features, and return the full ranking."""
    ranking = selection.build_importance_table(version.spark, candidates.importances, k)
    version.write_all(
        {
            "most_important_features": ranking.filter(f"rank <= {N_MOST_IMPORTANT}"),
            "selected_features": ranking.filter("selected"),
        }
    )
    return ranking


def _build_selected_training_set(
    version: Version, candidates: FeatureCandidates, n_features: int | None
) -> TrainingSet:
    feature_names = selection.select_by_importance(candidates.importances, n_features)
    actions = [
        lambda: TrainingSet.of(
            candidates.matrix(feature_names), feature_names, ROW_ID, LABEL
        ),
        lambda: write_importances(version, candidates, n_features),
        lambda: candidates.preparation(feature_names).save(version),
    ]
    return run_concurrently(version.spark, actions)[0]


def build_per_fold_training_set(
    folds_df: DataFrame,
    fit_features: Callable[[DataFrame], FeatureCandidates],
    n_features: int | None,
) -> TrainingSet:
    """Build a training set, fitting preprocessing and feature selection on each training split."""

    def build_fold_matrix(fold: int) -> tuple[DataFrame, int]:
        candidates = fit_features(folds_df.filter(f"fold != {fold}").drop("fold"))
        feature_names = selection.select_by_importance(
            candidates.importances, n_features
        )
        return candidates.matrix_of_folds(folds_df, feature_names), len(feature_names)

    actions = [partial(build_fold_matrix, fold) for fold in range(N_FOLDS)]
    matrices, feature_counts = zip(*run_concurrently(folds_df.sparkSession, actions))
    return TrainingSet.refitted(matrices, n_features or max(feature_counts))


def _write_history_summary(version: Version, imputed_df: DataFrame) -> None:
    labelled_df = imputed_df.filter(is_binary(LABEL))
    version.write(
        "extreme_routes", most_and_least_delayed(route_statistics(labelled_df))
    )
    version.write("delay_rates", delay_rates(labelled_df, ["dep_hour", "time_of_day"]))


def classify(
    spark: SparkSession,
    source: FlightSource,
    output_folder: str,
    model_specs: Contenders,
    n_features: int | None = N_SELECTED,
    groups: FeatureGroups = FeatureGroups(),
    balance: bool = False,
    ranking_forest: ForestSetting = RANKING_FOREST,
    refit_per_fold: bool = False,
) -> Version:
    """Tune and evaluate each model on the top engineered features by random forest importance.

    If `n_features` is None, the top half of the features is selected. With `balance`, the minority
    class is oversampled within each model's training rows. By default, encoding, scaling and
    feature selection are fitted once on all rows, so data leakage makes held-out scores optimistic.
    Set `refit_per_fold` to refit them on the training rows of each fold.
    """
    fit_features = partial(FeatureCandidates, groups=groups, forest=ranking_forest)
    with VersionedFolder(spark, output_folder).publish() as version:
        flights = read_flights(version, source)
        candidates = _fit_with_load_report(version, flights, fit_features)
        data, _ = run_concurrently(
            spark,
            [
                partial(_build_selected_training_set, version, candidates, n_features),
                partial(
                    _write_history_summary,
                    version,
                    fill_missing(flights, candidates.fills),
                ),
            ],
        )
        if balance:
            data = data.balanced(
                [ALL_ROWS] if refit_per_fold else [ALL_ROWS, *data.folds]
            )
        if refit_per_fold:
            folds_df, _ = shuffled_folds(
                flights.filter(is_binary(LABEL)), ROW_ID, LABEL
            )
            data = replace(
                build_per_fold_training_set(folds_df, fit_features, n_features),
                final=data,
            )
            data = data.balanced(data.folds) if balance else data
        tune_model = partial(_tune_and_report, version, output_folder, data)
        run_concurrently(
            spark,
            [partial(tune_model, *named_spec) for named_spec in model_specs.items()],
        )
        if len(model_specs) > 1:
            version.write(
                "metrics",
                version.read_together(f"{name}/metrics" for name in model_specs),
            )
    return version


def classify_by_one_hot_tree(
    spark: SparkSession,
    source: FlightSource,
    output_folder: str,
    model_spec: Contender = FULL["one_hot_tree"],
) -> Version:
    """Tune and evaluate a decision tree on the plain features, which do not depend on labels.

    Each fit one-hot encodes only the category levels present in its own training rows.
    """
    with VersionedFolder(spark, output_folder).publish() as version:
        plain_features = _fit_with_load_report(
            version, read_flights(version, source), PlainFeatures.fit
        )
        indexer = plain_features.level_numbers()
        indexer.save(version)
        data = indexer.training_set(plain_features.history)
        _tune_and_report(
            version, output_folder, data, "one_hot_tree", model_spec, indexer.names
        )
    return version


def classify_by_wide_importance(
    spark: SparkSession,
    source: FlightSource,
    output_folder: str,
    model_specs: Contenders,
    forest: ForestSetting = FULL_DEPTH_FOREST,
    n_features: int = 3,
) -> Version:
    """Tune and evaluate each model on the top plain features ranked by a deep random forest.

    `importances` ranks all numeric and one-hot features. The version notes record the maximum tree
    depth reached and the selected features, which the models see as x0, x1, ... in matrix order.
    """
    with VersionedFolder(spark, output_folder).publish() as version:
        plain_features = _fit_with_load_report(
            version, read_flights(version, source), PlainFeatures.fit
        )
        indexer = plain_features.level_numbers()
        trees = Trees.fit(indexer.training_set(plain_features.history), [forest])
        importances = trees.named_importances(indexer.names)
        selected_names = selection.select_by_importance(importances, n_features)
        version.notes.update(
            selected_features=selected_names, forest_depth=trees.depth()
        )
        ranking = selection.build_importance_table(spark, importances, n_features)
        version.write_all(
            {"importances": ranking, "selected_features": ranking.filter("selected")}
        )

        preprocessor = plain_features.preparation(
            plain_features.layout.model_features(selected_names)
        )
        preprocessor.save(version)
        feature_names = [feature.name for feature in preprocessor.features]
        matrix = preprocessor.matrix(plain_features.history, ROW_ID, [LABEL])
        data = TrainingSet.of(matrix, feature_names, ROW_ID, LABEL)
        tune_model = partial(_tune_and_report, version, output_folder, data)
        run_concurrently(
            spark,
            [partial(tune_model, *named_spec) for named_spec in model_specs.items()],
        )
    return version


def _select_by_f_test(
    version: Version, plain_features: PlainFeatures, n_features: int
) -> list[Feature]:
    """Write the plain features with the highest F values, and return them in matrix order."""
    top_features = selection.select_top_features(
        selection.f_test_scores(plain_features.layout), "f_value", n_features
    )
    selected_rows = (
        version.write("selected_features", top_features).select("feature").collect()
    )
    return plain_features.layout.model_features(
        [feature for (feature,) in selected_rows]
    )


def classify_by_exact_tree(
    spark: SparkSession,
    source: FlightSource,
    output_folder: str,
    n_features: int = 20,
    setting: TreeSetting = UNPRUNED_TREE,
) -> Version:
    """Fit and cross-validate an unpruned tree on unscaled plain features selected by F-test.

    `exact_tree/nodes` lists all tree nodes. If no feature can be tested (e.g. the data has a single
    class), it contains only the root and no model is evaluated.
    """
    with VersionedFolder(spark, output_folder).publish() as version:
        plain_features = _fit_with_load_report(
            version, read_flights(version, source), PlainFeatures.fit
        )
        features = [
            replace(f, divisor=1.0)
            for f in _select_by_f_test(version, plain_features, n_features)
        ]

        def write_nodes(nodes: DataFrame) -> None:
            version.write(
                "exact_tree/nodes", rename_class_columns(nodes).drop("tree_no")
            )

        if not features:
            class_sizes = plain_features.layout.class_sizes
            root_rows = (
                [(0, "T", 0, None, None, *class_sizes)] if any(class_sizes) else []
            )
            write_nodes(create_local_df(spark, root_rows, NODE_SCHEMA))
            return version
        preprocessor = plain_features.preparation(features)
        preprocessor.save(version)
        display_names = {
            internal.name: [original.name]
            for internal, original in zip(preprocessor.features, features)
        }
        matrix = preprocessor.matrix(plain_features.history, ROW_ID, [LABEL])
        data = TrainingSet.of(matrix, list(display_names), ROW_ID, LABEL)

        def fit_and_save_tree() -> None:
            tree = Trees.fit(data, [setting])
            save_model(version, "exact_tree", tree)
            write_nodes(tree.all_nodes(display_names))

        def evaluate_tree() -> None:
            write_evaluation(
                version, "exact_tree", cross_validate(Trees, data, setting)
            )

        run_concurrently(spark, [fit_and_save_tree, evaluate_tree])
    return version


def classify_by_f_test_naive_bayes(
    spark: SparkSession, source: FlightSource, output_folder: str, n_features: int = 20
) -> Version:
    """Tune and evaluate naive Bayes on plain features selected by F-test.

    The smoothing parameter is tuned on unshuffled folds and evaluated on shuffled folds.
    """
    with VersionedFolder(spark, output_folder).publish() as version:
        plain_features = _fit_with_load_report(
            version, read_flights(version, source), PlainFeatures.fit
        )
        preprocessor = plain_features.preparation(
            _select_by_f_test(version, plain_features, n_features)
        )
        preprocessor.save(version)
        matrix = preprocessor.matrix(plain_features.history, ROW_ID, [LABEL])
        feature_names = [feature.name for feature in preprocessor.features]
        build_training_set = partial(
            TrainingSet.of, matrix, feature_names, ROW_ID, LABEL
        )
        ordered_data, shuffled_data = run_concurrently(
            spark,
            [
                partial(build_training_set, ordered_folds),
                partial(build_training_set, shuffled_folds),
            ],
        )
        name = "naive_bayes"
        _tune_and_report(
            version,
            output_folder,
            ordered_data,
            name,
            FULL[name],
            report_on=shuffled_data,
        )
    return version

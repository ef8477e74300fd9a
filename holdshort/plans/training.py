"""Queries that fit, tune and apply individual classifiers on the core features."""

from collections.abc import Callable

from pyspark.ml.classification import NaiveBayes as MLlibNaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import make_scratch_path, create_local_df
from holdshort.features.engineered import CORE_FEATURES, build_core_feature_matrix
from holdshort.features.pipelines import engineered_pipeline
from holdshort.functions.scalars import is_binary
from holdshort.jobs.classification import write_evaluation
from holdshort.jobs.pipeline_search import PIPELINE_TRIAL_SCHEMA, search_pipeline
from holdshort.jobs.presets import SMALL_NETWORK
from holdshort.jobs.scoring import (
    DelayModel,
    cross_validate_refitted,
    score_schedule,
    train_calibrated_svm,
    train_model,
    train_network,
)
from holdshort.jobs.tuning import search_trees_at_random, tune_on_core_features
from holdshort.models.base import ALL_ROWS, Models, Setting, TrainingSet, training_bit
from holdshort.models.boosting import BoostedTrees, BoostingParams
from holdshort.models.knn import NEIGHBOR_GRID, NearestNeighbors
from holdshort.models.naive_bayes import NAIVE_BAYES_GRID, NaiveBayes, Smoothing
from holdshort.models.network import WEIGHT_SCHEMA, NetworkSetting
from holdshort.models.search import Search, TooFewRows, Trial
from holdshort.models.svm import SupportVectorMachines, SvmSetting
from holdshort.models.tree_nodes import ExtraTreesSetting, TreeSetting
from holdshort.models.trees import Trees
from holdshort.operators.folds import ordered_folds, shuffled_folds
from holdshort.operators.oversampling import generate_synthetic_rows
from holdshort.plans.similarity import labelled_points
from holdshort.sources.tables import (
    LABEL,
    NUMERIC_COLUMNS,
    ROW_ID,
    rename_class_columns,
    read_table,
)
from holdshort.sources.versions import VersionedFolder

HOLDOUT_FOLD = 0
# With fewer flights per label, the folds would have too few rows for the largest k (15).
_MIN_POINTS_PER_LABEL = 20


def _load_core_training_set(
    spark: SparkSession, data_dir: str, in_folds: bool
) -> TrainingSet:
    features_df, _ = build_core_feature_matrix(read_table(spark, data_dir, "flights"))
    return (TrainingSet.of if in_folds else TrainingSet.whole)(
        features_df, CORE_FEATURES, ROW_ID, LABEL
    )


def _predict_with_holdout(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[Models],
    params: Setting,
    output_col: str,
) -> DataFrame:
    """Train on all folds except the holdout fold, then predict every row."""
    dataset = _load_core_training_set(spark, data_dir, in_folds=True)
    model = model_cls.fit(dataset, [params], [HOLDOUT_FOLD])
    predictions_df = model.predict_with(dataset.real_rows, HOLDOUT_FOLD)
    return predictions_df.selectExpr(
        ROW_ID, f"label AS {LABEL}", "fold", output_col, "prediction"
    )


def _build_trial_table(
    spark: SparkSession,
    search: Search | None,
    get_params: Callable[[Trial], tuple],
    param_schema: str,
) -> DataFrame:
    trials = search.trials if search else []
    records = [(*get_params(t), t.mean_f1, t.sd_f1, t is search.best) for t in trials]
    return create_local_df(
        spark, records, f"{param_schema}, mean_f1 double, sd_f1 double, is_best boolean"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled flights to five shuffled, stratified folds."""
    labels_df = (
        read_table(spark, data_dir, "flights")
        .filter(is_binary(LABEL))
        .select(ROW_ID, LABEL)
    )
    return shuffled_folds(labels_df, ROW_ID, LABEL).rows


def gaussian_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scheduled flight's delay probability with naive Bayes fitted on all history."""
    model = DelayModel.fit(read_table(spark, data_dir, "flights"), "naive_bayes")
    return model.score(read_table(spark, data_dir, "scheduled_flights"), "schedule_id")


def refitted_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold naive Bayes predictions, refitting preprocessing on each training fold."""
    return cross_validate_refitted(
        read_table(spark, data_dir, "flights"), "naive_bayes"
    )


def random_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scheduled flight's delay probability with a saved and reloaded random forest."""
    scratch_dir = make_scratch_path(spark, "forest-scoring")
    train_model(
        spark,
        read_table(spark, data_dir, "flights"),
        f"{scratch_dir}/model",
        "random_forest",
    )
    schedule_df = read_table(spark, data_dir, "scheduled_flights")
    return score_schedule(
        schedule_df, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    ).read("scores")


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split condition, class counts and impurity per node of a depth-3 decision tree."""
    tree = Trees.fit(
        _load_core_training_set(spark, data_dir, in_folds=False),
        [TreeSetting(max_depth=3)],
    )
    return rename_class_columns(tree.node_table(spark))


def linear_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM and return its weights, or no rows if either class is missing."""
    dataset = _load_core_training_set(spark, data_dir, in_folds=False)
    terms = []
    if all(dataset.class_sizes()):
        fitted = SupportVectorMachines.fit(dataset, [SvmSetting("linear", gamma=None)])
        (svm,) = fitted.machines[ALL_ROWS]
        weights = {**dict(zip(CORE_FEATURES, svm.weights)), "intercept": svm.intercept}
        terms = [(term, weight, svm.objective) for term, weight in weights.items()]
    return create_local_df(spark, terms, "term string, weight double, objective double")


def neural_network_fit(
    spark: SparkSession, data_dir: str, params: NetworkSetting = SMALL_NETWORK
) -> DataFrame:
    """Train a network on all history and return its weights, or no rows if a class is missing."""
    flights_df = read_table(spark, data_dir, "flights")
    scratch_dir = make_scratch_path(spark, "network")
    try:
        return train_network(spark, flights_df, scratch_dir, params).read("weights")
    except TooFewRows:
        return create_local_df(spark, [], WEIGHT_SCHEMA)


def kernel_svm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's margin from an RBF-kernel SVM trained with fold 0 held out."""
    params = SvmSetting("radial", gamma="auto")
    return _predict_with_holdout(
        spark, data_dir, SupportVectorMachines, params, "margin"
    )


def calibrated_svm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SVM margins and calibrated probabilities for held-out and scheduled flights."""
    schema = (
        f"source string, id bigint, {LABEL} int, fold int, margin double, slope double,"
        " intercept double, score double"
    )
    flights_df = read_table(spark, data_dir, "flights")
    scratch_dir = make_scratch_path(spark, "svm-scoring")
    try:
        model_version = train_calibrated_svm(spark, flights_df, f"{scratch_dir}/model")
    except TooFewRows:
        return create_local_df(spark, [], schema)
    slope, intercept = model_version.notes["sigmoid"]
    sigmoid_cols = [F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept")]
    history_scores_df = model_version.read("held_out_margins").select(
        F.lit("history").alias("source"),
        F.col(ROW_ID).alias("id"),
        *(LABEL, "fold", "margin", *sigmoid_cols),
        (1 / (1 + F.exp(-(slope * F.col("margin") + intercept)))).alias("score"),
    )
    schedule_df = read_table(spark, data_dir, "scheduled_flights")
    scores_df = score_schedule(
        schedule_df, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    ).read("scores")
    schedule_scores_df = scores_df.select(
        F.lit("scheduled").alias("source"),
        F.col("schedule_id").alias("id"),
        *("margin", *sigmoid_cols, "score"),
    )
    return history_scores_df.unionByName(schedule_scores_df, allowMissingColumns=True)


def extra_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flight using 100 extremely randomised trees trained with fold 0 held out."""
    params = ExtraTreesSetting(n_trees=100, max_depth=10)
    return _predict_with_holdout(spark, data_dir, Trees, params, "score")


def boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flight using 100 gradient-boosted trees trained with fold 0 held out."""
    params = BoostingParams(n_trees=100, rate=0.1, max_depth=3)
    return _predict_with_holdout(spark, data_dir, BoostedTrees, params, "score")


def naive_bayes_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each variance smoothing value, then refit and save the best model."""
    flights_df = read_table(spark, data_dir, "flights")
    scratch_dir = make_scratch_path(spark, "bayes-search")
    try:
        search = tune_on_core_features(
            spark, flights_df, scratch_dir, NaiveBayes, NAIVE_BAYES_GRID
        )
    except TooFewRows:
        search = None
    return _build_trial_table(
        spark, search, lambda trial: (trial.setting.exponent,), "exponent int"
    )


def pipeline_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each encoder smoothing value by cross-validating the full pipeline with MLlib."""
    flights_df = read_table(spark, data_dir, "flights")
    scratch_dir = make_scratch_path(spark, "pipeline-search")
    classifier = MLlibNaiveBayes(modelType="gaussian")
    param_grid = {"priorShare": (0.001, 0.01)}
    try:
        run = search_pipeline(
            spark,
            flights_df,
            scratch_dir,
            engineered_pipeline(),
            classifier,
            param_grid,
        )
    except TooFewRows:
        return create_local_df(spark, [], PIPELINE_TRIAL_SCHEMA)
    return run.read("trials")


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each combination of metric, k and weighting on the raw numeric columns."""
    points_df = labelled_points(spark, data_dir)
    dataset = TrainingSet.of(points_df, NUMERIC_COLUMNS, ROW_ID, LABEL, ordered_folds)
    search = None
    if min(dataset.class_sizes()) >= _MIN_POINTS_PER_LABEL:
        search = Search(NearestNeighbors, dataset, NEIGHBOR_GRID)
    return _build_trial_table(
        spark,
        search,
        lambda trial: (trial.setting.metric, trial.setting.k, trial.setting.weighting),
        "metric string, k int, weighting string",
    )


def tree_random_search(
    spark: SparkSession, data_dir: str, n_trials: int = 5
) -> DataFrame:
    """Tune trees by random search, reporting validation and training F1 to expose overfitting."""
    flights_df = read_table(spark, data_dir, "flights")
    search = search_trees_at_random(
        spark, flights_df, make_scratch_path(spark, "tree-search"), n_trials
    )
    param_names = (
        "criterion",
        "max_depth",
        "min_split",
        "min_leaf",
        "max_features",
        "balanced",
    )
    return create_local_df(
        spark,
        [
            (trial_no, *(getattr(trial.setting, name) for name in param_names))
            + (trial.mean_f1, trial.sd_f1, trial.mean_train_f1, trial is search.best)
            for trial_no, trial in enumerate(search.trials, start=1)
        ],
        "trial_no int, criterion string, max_depth int, min_split int, min_leaf int,"
        " max_features string, balanced boolean, mean_f1 double, sd_f1 double,"
        " mean_train_f1 double, is_best boolean",
    )


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes with SMOTE, write the balanced table and return the synthetic rows."""
    dataset = _load_core_training_set(spark, data_dir, in_folds=False)
    generated_df = generate_synthetic_rows(
        dataset.rows, CORE_FEATURES, {training_bit(ALL_ROWS): dataset.class_sizes()}
    )
    generated_df = generated_df.drop("trains").withColumnRenamed("label", LABEL)
    with VersionedFolder(
        spark, make_scratch_path(spark, "balanced")
    ).publish() as version:
        synthetic_df = version.write("synthetic", generated_df)
        original_df = dataset.rows.selectExpr(
            ROW_ID, f"label AS {LABEL}", *CORE_FEATURES
        )
        added_df = synthetic_df.select("synthetic_no", LABEL, *CORE_FEATURES)
        version.write(
            "balanced", original_df.unionByName(added_df, allowMissingColumns=True)
        )
    return synthetic_df


def smote_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold naive Bayes predictions, applying SMOTE to the training folds only."""
    dataset = _load_core_training_set(spark, data_dir, in_folds=True)
    balanced = dataset.balanced(dataset.folds)
    scored_df = NaiveBayes.fit(balanced, [Smoothing()], dataset.folds).predict(
        dataset.real_rows
    )
    train_sizes = F.lit([sum(balanced.class_sizes(fold)) for fold in dataset.folds])
    n_train = F.get(train_sizes, "fold").cast("long").alias("n_train")
    predictions_df = scored_df.select(
        ROW_ID, "label", "fold", n_train, "score", "prediction"
    )
    with VersionedFolder(
        spark, make_scratch_path(spark, "balanced-validation")
    ).publish() as version:
        return write_evaluation(version, "naive_bayes", predictions_df).drop("model")

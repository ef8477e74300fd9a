"""Queries that build model features from historical and scheduled flights."""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import make_scratch_path, spread
from holdshort.features.engineered import (
    TARGET_ENCODED_FEATURES,
    FeatureGroups,
    Preparation,
    get_category_columns,
    build_core_feature_matrix,
    prepare_labelled_flights,
)
from holdshort.features.pipelines import engineered_pipeline
from holdshort.features.plain import PlainFeatures
from holdshort.features.selected import FeatureCandidates
from holdshort.functions.clock import CLOCK_ENCODINGS, with_clock_features
from holdshort.functions.scalars import is_binary
from holdshort.operators.folds import ordered_folds
from holdshort.operators.imputation import fill_missing, learn_fill_values
from holdshort.operators.target_encoding import TargetEncoding, encode_out_of_fold
from holdshort.sources.tables import (
    ATTRIBUTES,
    LABEL,
    ROW_ID,
    rename_class_columns,
    read_table,
)
from holdshort.sources.versions import VersionedFolder
from holdshort.stages.vectors import feature_names

_CATEGORY_COLUMNS = ("flight", "airline", "airport_from", "airport_to")


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing flight attributes with the median (numeric) or mode (categorical)."""
    flights = read_table(spark, data_dir, "flights")
    return fill_missing(flights, learn_fill_values(flights, ATTRIBUTES))


def clock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's time features, parsing departure time both as minutes and as HHMM."""
    flights = read_table(spark, data_dir, "flights").select(
        ROW_ID, "dep_time", "day_of_week"
    )
    feature_dfs = [
        with_clock_features(
            flights.withColumn("encoding", F.lit(encoding)), encoding=encoding
        )
        for encoding in CLOCK_ENCODINGS
    ]
    return reduce(DataFrame.unionByName, feature_dfs).drop("dep_time", "day_of_week")


def target_encoding_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed delay rate of every flight number, airline, airport and route."""
    history, _ = prepare_labelled_flights(
        read_table(spark, data_dir, "flights"), _CATEGORY_COLUMNS
    )
    return rename_class_columns(
        TargetEncoding.fit(history, get_category_columns(), LABEL).entries.table
    )


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each flight using only the other folds, to avoid target leakage."""
    history, _ = prepare_labelled_flights(
        read_table(spark, data_dir, "flights"), _CATEGORY_COLUMNS
    )
    with_folds, _ = ordered_folds(
        history.select(ROW_ID, LABEL, *_CATEGORY_COLUMNS), ROW_ID, LABEL
    )
    encoded = encode_out_of_fold(with_folds, get_category_columns(), LABEL, ROW_ID)
    return encoded.select(
        ROW_ID, "fold", *[f"{name}_smooth" for name in TARGET_ENCODED_FEATURES]
    )


def engineered_features(
    spark: SparkSession, data_dir: str, groups: FeatureGroups = FeatureGroups()
) -> DataFrame:
    """Build unscaled features for labelled flights; `groups` selects which to include."""
    flights = read_table(spark, data_dir, "flights")
    return Preparation.fit(
        flights, groups.columns, groups.clock_encoding
    ).engineer_history(flights)


def scaled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero entries of the engineered and indicator features, scaled to unit variance."""
    candidates = FeatureCandidates(read_table(spark, data_dir, "flights"))
    return candidates.layout.entries(candidates.engineered, ROW_ID, scaled=True).filter(
        "value != 0"
    )


def pipeline_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce `scaled_feature_matrix` from the vectors of a saved and reloaded ML pipeline."""
    flights = read_table(spark, data_dir, "flights")
    path = make_scratch_path(spark, "pipeline")
    engineered_pipeline().fit(flights).save(path)
    vectors = PipelineModel.load(path).transform(
        spread(flights).filter(is_binary(LABEL))
    )
    entry = F.posexplode(vector_to_array("features")).alias("feature_index", "value")
    name = F.get(F.lit(feature_names(vectors)).cast("array<string>"), "feature_index")
    entries = vectors.select(ROW_ID, entry).filter("value != 0")
    return entries.select(ROW_ID, name.alias("feature"), "feature_index", "value")


def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core training matrix: eight features scaled to unit variance, plus the label."""
    matrix, _ = build_core_feature_matrix(read_table(spark, data_dir, "flights"))
    return matrix


def scheduled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build core features for scheduled flights using a saved and reloaded `Preparation`."""
    _, preparation = build_core_feature_matrix(read_table(spark, data_dir, "flights"))
    folder = VersionedFolder(spark, make_scratch_path(spark, "preparation"))
    with folder.publish() as version:
        preparation.save(version)
    schedule = read_table(spark, data_dir, "scheduled_flights")
    return Preparation.load(folder.latest()).matrix(schedule, "schedule_id")


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse one-hot feature matrix for labelled flights, in long format."""
    encoder = PlainFeatures.fit(read_table(spark, data_dir, "flights"))
    return encoder.layout.entries(encoder.history, ROW_ID)


def one_hot_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode scheduled flights using the training layout, ignoring unseen categories."""
    encoder = PlainFeatures.fit(read_table(spark, data_dir, "flights"))
    return encoder.entries(
        read_table(spark, data_dir, "scheduled_flights"), "schedule_id"
    )

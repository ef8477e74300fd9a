"""Queries that evaluate external forecasting models against actual flight outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.scalars import finite, is_binary, is_finite
from holdshort.operators import calibration
from holdshort.operators.joins import salted_join
from holdshort.operators.metrics import Evaluation, approx_auc
from holdshort.sources.tables import LABEL, ROW_ID, rename_class_columns, read_table


def _load_labelled_forecasts(
    spark: SparkSession, data_dir: str, flight_columns: Sequence[str] = ()
) -> DataFrame:
    """Join forecasts with a model name to labelled flights, adding `label` and `flight_columns`."""
    forecasts = read_table(spark, data_dir, "delay_forecasts").dropna(
        subset="model_name"
    )
    flights = read_table(spark, data_dir, "flights").filter(is_binary(LABEL))
    outcomes = flights.selectExpr(ROW_ID, f"{LABEL} AS label", *flight_columns).dropna()
    return salted_join(forecasts, outcomes, [ROW_ID], spread_by="forecast_id")


def _load_evaluation_cases(
    spark: SparkSession, data_dir: str, flight_columns: Sequence[str] = ()
) -> DataFrame:
    """Load labelled forecasts with a valid binary prediction.

    Null or non-finite scores fall back to the prediction.
    """
    forecasts = _load_labelled_forecasts(spark, data_dir, flight_columns).filter(
        is_binary("prediction")
    )
    return forecasts.withColumn("score", F.coalesce(finite("score"), "prediction"))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's confusion matrix, accuracy, per-class metrics, weighted F1 and AUC."""
    return Evaluation(_load_evaluation_cases(spark, data_dir), ["model_name"]).report()


def model_report_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's accuracy, weighted F1 and AUC by departure airport."""
    group_keys = ["model_name", "airport_from"]
    report = Evaluation(
        _load_evaluation_cases(spark, data_dir, ["airport_from"]), group_keys
    ).report()
    return report.selectExpr(
        *group_keys, "n", "fn + tp AS n_delayed", "accuracy", "weighted_f1", "auc"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return Evaluation(
        _load_evaluation_cases(spark, data_dir), ["model_name"]
    ).roc_curve()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.005, without sorting its scores."""
    return rename_class_columns(
        approx_auc(_load_evaluation_cases(spark, data_dir), ["model_name"])
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid per model (Platt scaling) that maps its scores to delay probabilities."""
    scored = _load_labelled_forecasts(spark, data_dir).filter(is_finite("score"))
    return calibration.fit_platt_calibration(scored, ["model_name"])

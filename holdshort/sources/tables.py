"""Schemas, column groups and a reader for the flight tables."""

from pyspark.sql import DataFrame, SparkSession

ROW_ID = "row_id"
LABEL = "is_delayed"

# The eight fields of a flight record, in CSV column order.
FLIGHT_FIELDS = {
    "flight": "double",
    "dep_time": "double",
    "duration": "double",
    "airline": "string",
    "airport_from": "string",
    "airport_to": "string",
    "day_of_week": "int",
    LABEL: "int",
}
ATTRIBUTES = tuple(name for name in FLIGHT_FIELDS if name != LABEL)
NUMERIC_COLUMNS = ("flight", "dep_time", "duration")
CATEGORICAL_COLUMNS = ("airline", "airport_from", "airport_to", "day_of_week", LABEL)
DELAY_STATUS = {0: "On Time", 1: "Delayed"}

_ATTRIBUTE_DDL = ", ".join(f"{name} {FLIGHT_FIELDS[name]}" for name in ATTRIBUTES)

SCHEMAS = {
    "flights": f"row_id bigint, {_ATTRIBUTE_DDL}, {LABEL} int",
    "flight_csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "flight_reports": (
        "report_id bigint, row_id bigint, is_correction boolean, reported_at timestamp_ntz,"
        f" departed_at timestamp_ntz, {_ATTRIBUTE_DDL}, {LABEL} int"
    ),
    "scheduled_flights": f"schedule_id bigint, departs_at timestamp_ntz, {_ATTRIBUTE_DDL}",
    "delay_forecasts": (
        "forecast_id bigint, row_id bigint, model_name string, issued_at timestamp_ntz,"
        " prediction int, score double"
    ),
    "projection_planes": "plane_id bigint, "
    + ", ".join(
        f"{vector}_{name} double" for vector in "uv" for name in NUMERIC_COLUMNS
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def rename_class_columns(df: DataFrame) -> DataFrame:
    """Rename an operator's negative/positive class columns to on_time/delayed."""
    return df.withColumnsRenamed(
        {
            f"{statistic}_{old_suffix}": f"{statistic}_{new_suffix}"
            for statistic in ("n", "mean")
            for old_suffix, new_suffix in (
                ("negative", "on_time"),
                ("positive", "delayed"),
            )
        }
    )

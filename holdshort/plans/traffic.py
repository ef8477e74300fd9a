"""Queries that aggregate flight delays by route, airline and time."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.features.engineered import prepare_labelled_flights, route
from holdshort.features.traffic import (
    delay_rates,
    most_and_least_delayed,
    route_statistics,
)
from holdshort.operators.joins import Lookup
from holdshort.sources.tables import read_table


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    required_columns = ["dep_time", "duration", "airport_from", "airport_to"]
    labelled_flights, _ = prepare_labelled_flights(
        read_table(spark, data_dir, "flights"), required_columns
    )
    return route_statistics(labelled_flights)


def delay_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay rates by airline, weekday, departure hour and time of day."""
    dimensions = ["airline", "day_of_week", "dep_hour", "time_of_day"]
    return delay_rates(read_table(spark, data_dir, "flights"), dimensions)


def route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's flight count, delay rate, mean times and common-route flag."""
    return _routes(spark, data_dir).drop("n_delayed")


def extreme_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten common routes by delay rate."""
    return most_and_least_delayed(_routes(spark, data_dir))


def scheduled_route_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join scheduled flights to their historical route statistics."""
    route_stats = _routes(spark, data_dir).select(
        "route", "n_flights", "delay_rate", "is_common_route"
    )
    schedule = read_table(spark, data_dir, "scheduled_flights").withColumn(
        "route", route()
    )
    enriched_df = Lookup.of_stored(route_stats).attach(
        schedule, ["route"], "schedule_id"
    )
    return enriched_df.select("schedule_id", *route_stats.columns).fillna(
        {"is_common_route": 0}
    )

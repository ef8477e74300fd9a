"""Calendar and time-of-day features derived from a numeric departure time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import quoted

CLOCK_ENCODINGS = ("minutes", "hhmm")

# Inclusive hour range of each time-of-day bucket; all other hours are 'Night'.
DAY_PARTS = {"Morning": (6, 12), "Afternoon": (13, 17), "Evening": (18, 20)}
# Inclusive hour ranges of the morning and evening peaks.
RUSH_HOURS = ((7, 9), (16, 18))
# Days of the week use ISO numbering (Monday = 1).
SATURDAY = 6


def minute_of_day(column: str, encoding: str = "minutes") -> Column:
    """Convert a time to whole minutes since midnight (0 to 1439), wrapping out-of-range values.

    With 'minutes' encoding, 692 is 11:32. With 'hhmm', it is 6 hours and 92 minutes, or 7:32.
    """
    if encoding not in CLOCK_ENCODINGS:
        raise ValueError(f"encoding must be one of {CLOCK_ENCODINGS}, not {encoding!r}")
    value = quoted(column)
    period = 1440 if encoding == "minutes" else 2400
    minutes = f"pmod(floor({value} % {period}), {period})"
    if encoding == "hhmm":
        minutes = f"({minutes} DIV 100 * 60 + {minutes} % 100) % 1440"
    return F.expr(f"IF(abs({value}) < double('inf'), int({minutes}), NULL)")


def time_of_day(hour_col: str, name_midnight: bool = True) -> Column:
    """Map an hour to its time-of-day bucket. Hour 0 maps to null if `name_midnight` is False."""
    value = quoted(hour_col)
    when_clauses = " ".join(
        f"WHEN {value} BETWEEN {start} AND {end} THEN '{name}'"
        for name, (start, end) in DAY_PARTS.items()
    )
    return F.expr(
        f"CASE {when_clauses} WHEN {value} >= {0 if name_midnight else 1} THEN 'Night' END"
    )


def is_rush_hour(hour_col: str) -> Column:
    """Return 1 if the hour is in the morning or evening peak, otherwise 0."""
    condition = " OR ".join(
        f"{quoted(hour_col)} BETWEEN {start} AND {end}" for start, end in RUSH_HOURS
    )
    return F.expr(f"int({condition})")


def is_weekend(day_col: str) -> Column:
    """Return 1 for Saturday or Sunday and 0 for weekdays."""
    return F.expr(f"int({quoted(day_col)} >= {SATURDAY})")


def with_clock_features(
    df: DataFrame,
    time_col: str = "dep_time",
    day_col: str = "day_of_week",
    encoding: str = "minutes",
) -> DataFrame:
    """Add dep_hour, dep_minute, time_decimal, time_of_day, is_rush_hour and is_weekend.

    Null inputs produce null features. With 'hhmm' encoding, time_of_day is null for hour 0.
    """
    time_df = df.withColumn("_minute", minute_of_day(time_col, encoding)).selectExpr(
        "* EXCEPT (_minute)",
        "int(_minute DIV 60) AS dep_hour",
        "_minute % 60 AS dep_minute",
    )
    return time_df.withColumns(
        {
            "time_decimal": F.expr("dep_hour + dep_minute / 60"),
            "time_of_day": time_of_day("dep_hour", name_midnight=encoding == "minutes"),
            "is_rush_hour": is_rush_hour("dep_hour"),
            "is_weekend": is_weekend(day_col),
        }
    )

"""Convert flights to item baskets using four binning schemes for departure time and duration."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import recode
from holdshort.operators.binning import BinLearner, Binning
from holdshort.operators.rules import BasketSchema
from holdshort.sources.tables import LABEL

# Item names for weekdays and class labels.
DAY_NAMES = {1: "Mon", 2: "Tue", 3: "Wed", 4: "Thu", 5: "Fri", 6: "Sat", 7: "Sun"}
CLASS_NAMES = {0: "NotDelayed", 1: "Delayed"}

# Bin labels, from the lowest bin to the highest.
TIME_SPANS = ("Early", "Midday", "Evening", "Night")
TIME_QUARTILES = ("Q1_Time", "Q2_Time", "Q3_Time", "Q4_Time")
TIME_CLUSTERS = ("Time_Clust1", "Time_Clust2", "Time_Clust3", "Time_Clust4")
TIME_BLOCKS = ("Morning_0-6", "Midday_6-12", "Afternoon_12-18", "Evening_18-24")
LENGTH_TERTILES = ("Short", "Medium", "Long")
LENGTH_CLUSTERS = ("Length_Clust1", "Length_Clust2", "Length_Clust3", "Length_Clust4")
LENGTH_CLASSES = ("VeryShort", "Short", "Medium", "Long")

CLUSTERINGS = (
    ("duration", LENGTH_TERTILES),
    ("dep_time", TIME_CLUSTERS),
    ("duration", LENGTH_CLUSTERS),
)

FLIGHT_BASKET_SCHEMA = BasketSchema(
    attributes=("Time", "Length", "Airline", "AirportFrom", "AirportTo", "DayOfWeek"),
    label="Class",
    classes=tuple(CLASS_NAMES.values()),
    many_valued=("Airline", "AirportFrom", "AirportTo"),
)
DELAYED_CONSEQUENT = FLIGHT_BASKET_SCHEMA.consequent(CLASS_NAMES[1])


class BinningScheme(NamedTuple):
    """Bin definitions for the Time and Length items."""

    time: Binning
    length: Binning


FIXED_BINNING_SCHEME = BinningScheme(
    Binning.fixed("dep_time", TIME_BLOCKS, upper_limits=(360, 720, 1080)),
    Binning.fixed("duration", LENGTH_CLASSES, upper_limits=(60, 180, 300)),
)


def fit_binning_schemes(flights: DataFrame) -> dict[str, BinningScheme]:
    """Fit the bins and return all four schemes in tie-breaking order."""
    learner = BinLearner(flights, ["dep_time", "duration"])
    length_bins_k3, time_bins_k4, length_bins_k4 = learner.kmeans(CLUSTERINGS)
    return {
        "Original": BinningScheme(
            learner.equal_width("dep_time", TIME_SPANS), length_bins_k3
        ),
        "EqualFreq": BinningScheme(
            learner.equal_frequency("dep_time", TIME_QUARTILES),
            learner.equal_frequency("duration", LENGTH_TERTILES),
        ),
        "KMeans": BinningScheme(time_bins_k4, length_bins_k4),
        "Fixed": FIXED_BINNING_SCHEME,
    }


def build_flight_baskets(
    flights: DataFrame,
    keep: Sequence[str] = (),
    schemes: Mapping[str, BinningScheme] | None = None,
) -> DataFrame:
    """Build one basket per flight and binning scheme, using only the fixed scheme by default.

    Null and unmapped values produce no item, and unlabelled flights have no Class item.
    """
    schemes = schemes or {"Fixed": FIXED_BINNING_SCHEME}
    stack_args = [
        expr
        for name, scheme in schemes.items()
        for expr in (F.lit(name), scheme.time.label(), scheme.length.label())
    ]
    class_label = (
        recode(LABEL, CLASS_NAMES)
        if LABEL in flights.columns
        else F.expr("string(NULL)")
    )
    return flights.select(
        *keep,
        F.stack(F.lit(len(schemes)), *stack_args).alias("scheme", "Time", "Length"),
        F.col("airline").alias("Airline"),
        F.col("airport_from").alias("AirportFrom"),
        F.col("airport_to").alias("AirportTo"),
        recode("day_of_week", DAY_NAMES).alias("DayOfWeek"),
        class_label.alias("Class"),
    )

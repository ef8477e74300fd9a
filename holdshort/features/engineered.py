"""Flight feature engineering: imputation, target encoding, time features and interactions."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, spread
from holdshort.functions.clock import with_clock_features
from holdshort.functions.scalars import (
    composite_key,
    is_binary,
    is_finite,
    format_plain_decimal,
)
from holdshort.operators.categories import compute_common_group_threshold
from holdshort.operators.imputation import FillValues, fill_missing, learn_fill_values
from holdshort.operators.joins import Lookup
from holdshort.operators.layout import Feature
from holdshort.operators.scaling import compute_column_stats
from holdshort.operators.target_encoding import (
    SMOOTHING_BASE,
    TargetEncoding,
    smoothing_weight,
)
from holdshort.sources.tables import ATTRIBUTES, LABEL, ROW_ID
from holdshort.sources.versions import Version

TARGET_ENCODED_FEATURES = ("flight", "airline", "airport_from", "airport_to", "route")

# Each interaction is the product of two features, divided by a constant.
INTERACTIONS = {
    "airline_route": ("airline_smooth", "route_smooth", 1),
    "flight_length": ("flight_smooth", "duration", 100),
    "time_length": ("time_decimal", "duration", 100),
}

# SQL expressions for derived columns. time_of_day may be null when dep_hour is 0.
FEATURE_EXPRESSIONS = {
    name: f"{a} * {b} / {scale}" for name, (a, b, scale) in INTERACTIONS.items()
} | {"time_of_day": "IF(dep_hour = 0, nvl(time_of_day, 'Unnamed'), time_of_day)"}

# A small, fixed feature set for models trained without feature selection.
CORE_FEATURES = (
    "dep_time",
    "duration",
    "flight_smooth",
    "route_smooth",
    "time_decimal",
    *INTERACTIONS,
)


def route() -> Column:
    """Build a directed route key from origin and destination, such as 'XANO_QALI'."""
    return composite_key("airport_from", "airport_to")


def get_category_columns(
    names: Sequence[str] = TARGET_ENCODED_FEATURES,
) -> dict[str, Column]:
    """Return the string category expression for each target-encoded feature."""
    derived = {
        "flight": F.when(is_finite("flight"), format_plain_decimal("flight")),
        "route": route(),
    }
    return {name: derived[name] if name in derived else F.col(name) for name in names}


def prepare_labelled_flights(
    flights: DataFrame, impute_columns: Sequence[str] = ATTRIBUTES
) -> tuple[DataFrame, FillValues]:
    """Return the imputed flights labelled 0 or 1, and the fill values fitted on all flights."""
    fill_values = learn_fill_values(flights, impute_columns)
    return fill_missing(flights.filter(is_binary(LABEL)), fill_values), fill_values


@dataclass(frozen=True)
class FeatureGroups:
    """Configuration for feature groups, time parsing and target encoding smoothing.

    Interactions are built only when clock features are also enabled.
    """

    routes: bool = True
    clock: bool = True
    interactions: bool = True
    clock_encoding: str = "minutes"
    smoothing_base: Fraction = SMOOTHING_BASE

    @property
    def numeric(self) -> list[str]:
        names = ["dep_time", "duration"]
        names += [
            f"{name}_smooth"
            for name in TARGET_ENCODED_FEATURES
            if self.routes or name != "route"
        ]
        names += ["time_decimal", "dep_hour"] if self.clock else []
        if self.clock and self.interactions:
            names += [
                name for name, (a, b, _) in INTERACTIONS.items() if {a, b} <= set(names)
            ]
        return names

    @property
    def categorical(self) -> list[str]:
        names = ["day_of_week"]
        names += ["is_common_route"] if self.routes else []
        names += ["time_of_day", "is_rush_hour", "is_weekend"] if self.clock else []
        return names

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]


def _get_required_encodings(columns: Sequence[str]) -> list[str]:
    dependencies = {
        operand for name in columns for operand in INTERACTIONS.get(name, (name,))
    }
    if "is_common_route" in columns:
        dependencies.add("route_smooth")
    return [
        name for name in TARGET_ENCODED_FEATURES if f"{name}_smooth" in dependencies
    ]


@dataclass(frozen=True)
class Preparation:
    """Preprocessor fitted on historical flights that computes the features of any flight.

    `columns` lists the engineered columns; `features` defines the scaled model inputs.
    """

    columns: Sequence[str]
    fills: FillValues
    encoding: TargetEncoding | None = None
    common_route_size: float | None = None
    clock_encoding: str = "minutes"
    features: Sequence[Feature] = ()

    @classmethod
    def fit(
        cls,
        flights: DataFrame,
        columns: Sequence[str],
        clock_encoding: str = "minutes",
        smoothing_base: Fraction = SMOOTHING_BASE,
    ) -> "Preparation":
        """Fit the fill values and the target encodings that `columns` depend on."""
        labelled_df, fill_values = prepare_labelled_flights(flights)
        category_columns = get_category_columns(_get_required_encodings(columns))
        smoothing = partial(smoothing_weight, base=smoothing_base)
        encoding = TargetEncoding.fit(labelled_df, category_columns, LABEL, smoothing)
        routes = encoding.entries.table.filter("feature = 'route'")
        route_threshold = (
            compute_common_group_threshold(routes, "n")
            if "is_common_route" in columns
            else None
        )
        return cls(columns, fill_values, encoding, route_threshold, clock_encoding)

    def for_model(self, features: Sequence[Feature]) -> "Preparation":
        """Return a copy that produces only the given features."""
        columns = list(dict.fromkeys(feature.column for feature in features))
        return replace(self, columns=columns, features=features)

    def engineer(
        self, df: DataFrame, id_column: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the id, `keep` columns and unscaled engineered columns for each flight."""
        df = fill_missing(df, self.fills)
        if required_encodings := _get_required_encodings(self.columns):
            df = self.encoding.apply(
                df, get_category_columns(required_encodings), id_column
            )
        exprs = FEATURE_EXPRESSIONS | {
            "is_common_route": f"int(route_rows >= {self.common_route_size})"
        }
        return with_clock_features(df, encoding=self.clock_encoding).selectExpr(
            id_column,
            *keep,
            *[f"{exprs.get(name, name)} AS {name}" for name in self.columns],
        )

    def engineer_history(self, flights: DataFrame) -> DataFrame:
        """Apply `engineer` to the flights labelled 0 or 1, keeping the label column."""
        return self.engineer(flights.filter(is_binary(LABEL)), ROW_ID, [LABEL])

    def scale(self, engineered_df: DataFrame) -> DataFrame:
        """Replace the engineered columns with the scaled model features."""
        passthrough = [
            name for name in engineered_df.columns if name not in self.columns
        ]
        return engineered_df.select(
            *passthrough, *[f.value().alias(f.name) for f in self.features]
        )

    def matrix(
        self, df: DataFrame, id_column: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the id, `keep` columns and scaled model features for each flight."""
        return self.scale(self.engineer(df, id_column, keep))

    def save(self, version: Version) -> None:
        """Save the fitted preprocessor so it can be applied without the training data."""
        if self.encoding is not None:
            version.write("encodings", self.encoding.entries.table)
            version.notes["encodings"] = [
                self.encoding.entries.n_bytes,
                self.encoding.prior,
            ]
        version.notes["preparation"] = {
            "columns": self.columns,
            "fills": self.fills,
            "common_route_size": self.common_route_size,
            "clock_encoding": self.clock_encoding,
            "features": [asdict(feature) for feature in self.features],
        }

    @classmethod
    def load(cls, version: Version) -> "Preparation":
        """Load a preprocessor written by `save`."""
        metadata = version.notes["preparation"]
        encoding = None
        if "encodings" in version.notes:
            n_bytes, prior = version.notes["encodings"]
            encoding = TargetEncoding(Lookup(version.read("encodings"), n_bytes), prior)
        features = [Feature(**feature) for feature in metadata["features"]]
        return cls(**{**metadata, "encoding": encoding, "features": features})


def build_core_feature_matrix(flights: DataFrame) -> tuple[DataFrame, Preparation]:
    """Return the labelled flights' core features at unit variance, and the fitted preprocessor.

    The features are checkpointed before scaling.
    """
    base_preprocessor = Preparation.fit(flights, CORE_FEATURES)
    engineered_df = checkpoint(base_preprocessor.engineer_history(spread(flights)))
    column_stats = compute_column_stats(engineered_df, CORE_FEATURES)
    preprocessor = base_preprocessor.for_model(
        [
            Feature(name, name, divisor=s.unit_variance_divisor)
            for name, s in column_stats.items()
        ]
    )
    return preprocessor.scale(engineered_df), preprocessor

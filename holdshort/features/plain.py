"""Raw flight features: departure time, duration, and one-hot airline, airports and weekday."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.features.engineered import Preparation, prepare_labelled_flights
from holdshort.functions.scalars import recode
from holdshort.models.base import TrainingSet
from holdshort.operators.imputation import FillValues, fill_missing
from holdshort.operators.joins import Lookup
from holdshort.operators.layout import Feature, FeatureLayout, replace_levels
from holdshort.sources.tables import LABEL, ROW_ID
from holdshort.sources.versions import Version

RAW_NUMERIC_FEATURES = ("dep_time", "duration")
RAW_CATEGORICAL_FEATURES = ("airline", "airport_from", "airport_to", "day_of_week")


@dataclass(frozen=True)
class LevelNumbers:
    """Preprocessor that indexes categorical levels; `names` maps columns to their indicator names.

    The indices are nominal, not ordinal. A tree creates indicators only for the levels in its own
    training data, so the encoding is refitted for each fold and an unseen level leaves all
    indicators at zero.
    """

    fills: FillValues
    numbers: Lookup
    names: Mapping[str, Sequence[str]]

    def matrix(
        self, df: DataFrame, id_column: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the id, `keep` columns and features. Unseen levels share one reserved index."""
        df = fill_missing(df, self.fills)
        df = replace_levels(df, list(self.names), self.numbers, "number", id_column)
        unseen_indices = {column: len(levels) for column, levels in self.names.items()}
        return df.fillna(unseen_indices).select(
            id_column, *keep, *RAW_NUMERIC_FEATURES, *self.names
        )

    def training_set(self, labelled_df: DataFrame) -> TrainingSet:
        """Build a training set for tree models, assigning the labelled flights to folds."""
        features_df = self.matrix(labelled_df, ROW_ID, [LABEL])
        dataset = TrainingSet.of(
            features_df, [*RAW_NUMERIC_FEATURES, *self.names], ROW_ID, LABEL
        )
        return replace(
            dataset, n_levels={c: len(levels) + 1 for c, levels in self.names.items()}
        )

    def save(self, version: Version) -> None:
        """Save the fitted preprocessor so it can be applied without the training data."""
        version.write("levels", self.numbers.table)
        version.notes["levels"] = {"fills": self.fills, "names": self.names}

    @classmethod
    def load(cls, version: Version) -> "LevelNumbers":
        """Load a preprocessor written by `save`."""
        return cls(
            numbers=Lookup.of_stored(version.read("levels")), **version.notes["levels"]
        )


@dataclass(frozen=True)
class PlainFeatures:
    """Imputed, labelled training data and the wide one-hot layout fitted on it."""

    history: DataFrame
    fills: FillValues
    layout: FeatureLayout

    @classmethod
    def fit(cls, flights: DataFrame) -> "PlainFeatures":
        """Fit the fill values on all flights and the categorical levels on the labelled ones."""
        labelled_df, fill_values = prepare_labelled_flights(flights)
        layout = FeatureLayout.fit(
            labelled_df, RAW_NUMERIC_FEATURES, RAW_CATEGORICAL_FEATURES, LABEL
        )
        return cls(labelled_df, fill_values, layout)

    def entries(self, df: DataFrame, id_column: str) -> DataFrame:
        """Encode flights in long format using this layout. An unseen level sets no indicator."""
        return self.layout.entries(fill_missing(df, self.fills), id_column)

    def preparation(self, features: Sequence[Feature]) -> Preparation:
        """Return a preprocessor that outputs the given features as columns x0, x1, ...

        Levels are unsafe as column names: they may differ only in case or contain any character.
        """
        renamed = [replace(feature, name=f"x{i}") for i, feature in enumerate(features)]
        return Preparation(columns=(), fills=self.fills).for_model(renamed)

    def level_numbers(self) -> LevelNumbers:
        """Return a category indexer for tree models, which need no explicit one-hot columns."""
        features = self.layout.model_features()
        columns = [feature.column for feature in features]
        indexed_columns = [
            column for column in RAW_CATEGORICAL_FEATURES if column in columns
        ]
        indicator_names = {
            c: [f.name for f in features if f.column == c] for c in indexed_columns
        }
        first_index = recode(
            "column_name", {c: columns.index(c) for c in indexed_columns}
        )
        index_lookup = self.layout.features.view(
            lambda df: df.filter("is_indicator").select(
                "column_name",
                "level",
                (F.col("feature_index") - first_index).alias("number"),
            )
        )
        return LevelNumbers(self.fills, index_lookup, indicator_names)

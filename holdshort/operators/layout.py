"""Feature matrix layout: numeric features followed by a one-hot indicator per category level."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import run_concurrently
from holdshort.functions.scalars import finite, quoted, sql_double
from holdshort.operators.categories import unpivot_categories
from holdshort.operators.joins import Lookup
from holdshort.operators.ordering import add_row_numbers
from holdshort.operators.scaling import DIVISOR_FORMAT

# A model stores a weight or a name per feature, so the feature count is limited.
MAX_FEATURES_SETTING = "spark.holdshort.maxModelFeatures"
DEFAULT_MAX_FEATURES = 1_000_000


@dataclass(frozen=True)
class Feature:
    """A matrix column scaled to unit variance: a numeric feature or the indicator of a `level`."""

    name: str
    column: str
    level: str | None = None
    divisor: float = 1.0

    def value(self) -> Column:
        """Return the scaled feature value. Indicators are 0 for unseen or null levels."""
        if self.level is None:
            return F.expr(f"{quoted(self.column)} / {sql_double(self.divisor)}")
        return F.when(F.col(self.column) == self.level, 1 / self.divisor).otherwise(0.0)


def replace_levels(
    df: DataFrame,
    columns: Sequence[str],
    levels: Lookup,
    value_column: str,
    id_column: str,
) -> DataFrame:
    """Replace each category with `value_column` from a lookup keyed by (column_name, level)."""
    for column in columns:
        column_levels = levels.table.filter(F.col("column_name") == column)
        lookup = Lookup(
            column_levels.select(F.col("level").alias(column), value_column),
            levels.n_bytes,
        )
        keyed_df = df.withColumn(column, F.col(column).cast("string"))
        joined_df = lookup.attach(keyed_df, [column], id_column)
        df = joined_df.drop(column).withColumnRenamed(value_column, column)
    return df


def _unpivot_numeric(
    df: DataFrame, numeric: Sequence[str], id_column: str
) -> DataFrame:
    """Unpivot numeric columns to (column_name, level, value) rows with an empty level."""
    numeric_df = df.select(
        id_column, *[F.col(column).cast("double") for column in numeric]
    )
    unpivoted_df = numeric_df.unpivot(id_column, list(numeric), "column_name", "value")
    return unpivoted_df.withColumn("level", F.lit(""))


def _unpivot_indicators(
    df: DataFrame, categorical: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot categorical columns to one (column_name, level) row per active indicator."""
    return unpivot_categories(df, categorical, id_columns).withColumnRenamed(
        "category", "level"
    )


def _listed_moments(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str
) -> DataFrame:
    """Compute the count and moments of the explicit matrix entries per feature and label."""

    def build_moments(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(value).alias("listed"),
            F.avg(value).alias("average"),
            F.var_pop(value).alias("spread"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    moment_dfs = []
    if numeric:
        numeric_moments = df.groupBy(label).agg(
            F.array(*map(build_moments, numeric)).alias("moments")
        )
        moment_dfs.append(
            numeric_moments.selectExpr(quoted(label), "inline(moments)", "'' AS level")
        )
    if categorical:
        combination_counts = df.groupBy(label, *categorical).count()
        moment_dfs.append(
            _unpivot_indicators(combination_counts, categorical, [label, "count"])
            .groupBy(label, "column_name", "level")
            .agg(F.expr("sum(count) AS listed"))
            .selectExpr("*", "1D AS average", "0D AS spread", "1D AS low", "1D AS high")
        )
    return reduce(DataFrame.unionByName, moment_dfs)


@dataclass(frozen=True)
class FeatureLayout:
    """Names, indices and per-class moments of all features, stored as a table.

    Indicators follow the numeric features, ordered by column and then by ascending level, with no
    level dropped. The moments include the sparse matrix's implicit zeros and are sufficient
    statistics for scaling and univariate feature selection.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    features: Lookup
    class_sizes: tuple[int, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        label: str,
    ) -> "FeatureLayout":
        """Fit the layout on rows labelled 0 or 1."""
        class_filters = [f"FILTER (WHERE {quoted(label)} = {c})" for c in (0, 1)]
        moments_df = (
            _listed_moments(df, numeric, categorical, label)
            .groupBy("column_name", "level")
            .agg(
                *[
                    F.expr(f"nvl(max({moment}) {class_filters[c]}, 0) AS {moment}_{c}")
                    for moment in ("listed", "average", "spread")
                    for c in (0, 1)
                ],
                F.expr("min(low) = max(high) AS has_one_value"),
            )
        )
        column = F.col("column_name")
        is_string = column.isin(
            [name for name, data_type in df.dtypes if data_type == "string"]
        )
        moments_df = moments_df.withColumns(
            {
                "column_no": F.array_position(F.lit([*numeric, *categorical]), column),
                "level_number": F.when(~is_string, F.expr("try_cast(level AS DOUBLE)")),
            }
        )
        (ordered_df, _), class_sizes = run_concurrently(
            df.sparkSession,
            [
                lambda: add_row_numbers(
                    moments_df, ["column_no", "level_number", "level"]
                ),
                lambda: tuple(
                    df.selectExpr(*[f"count(*) {f}" for f in class_filters]).first()
                ),
            ],
        )
        features = _with_moments(ordered_df, len(numeric), class_sizes)
        return cls(numeric, categorical, Lookup.of_stored(features), class_sizes)

    def entries(self, df: DataFrame, id_column: str, scaled: bool = False) -> DataFrame:
        """Return the matrix in long format: each row's numeric values and active indicators."""
        keys = ["column_name", "level"]
        lookup = self.features.view(
            lambda t: t.select(*keys, "feature", "feature_index", "divisor")
        )
        indicators = _unpivot_indicators(df, self.categorical, [id_column]).selectExpr(
            "*", "1D AS value"
        )
        entries = _unpivot_numeric(df, self.numeric, id_column).unionByName(indicators)
        return lookup.attach(entries, keys, id_column, "inner").selectExpr(
            quoted(id_column),
            "feature",
            "feature_index",
            "value / divisor AS value" if scaled else "value",
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add `_indicators`, with the feature_index and divisor of each categorical column's level.

        Unseen or null levels produce a null entry.
        """
        indicator_columns = [f"_indicator{i}" for i in range(len(self.categorical))]
        for column, indicator_column in zip(self.categorical, indicator_columns):
            levels = self.features.table.filter(
                F.col("column_name") == column
            ).selectExpr(
                "level AS _level",
                f"struct(feature_index, divisor) AS {indicator_column}",
            )
            keyed_df = df.withColumn("_level", F.col(column).cast("string"))
            df = Lookup(levels, self.features.n_bytes).attach(keyed_df, ["_level"])
        indicators = F.array(*indicator_columns).cast(
            "array<struct<feature_index int, divisor double>>"
        )
        return df.withColumn("_indicators", indicators).drop(
            "_level", *indicator_columns
        )

    def with_sparse_row(self, df: DataFrame) -> DataFrame:
        """Add the unscaled sparse row as `_indices` and `_values`, filling numeric nulls with 0."""
        numeric_values = F.array(
            *(F.coalesce(finite(column), F.lit(0.0)) for column in self.numeric)
        )
        active_indices = F.array_compact("_indicators.feature_index")
        sparse_columns = {
            "_indices": F.concat(F.lit(list(range(len(self.numeric)))), active_indices),
            "_values": F.concat(
                numeric_values, F.array_repeat(F.lit(1.0), F.size(active_indices))
            ),
        }
        return self.with_indicators(df).withColumns(sparse_columns).drop("_indicators")

    def scaled_vectors(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return each row's ID and sparse `vector` (indices, values), scaled to unit variance."""
        numeric_values = [
            F.coalesce(f.value(), F.lit(0.0)) for f in self.model_features(self.numeric)
        ]
        indicators = F.array_compact("_indicators")
        indices = F.concat(
            F.lit(list(range(len(numeric_values)))), indicators["feature_index"]
        )
        values = F.concat(
            F.array(*numeric_values),
            F.transform(indicators["divisor"], lambda d: 1 / d),
        )
        vector = F.struct(indices.alias("indices"), values.alias("values"))
        return self.with_indicators(df).select(id_column, vector.alias("vector"))

    def model_features(self, names: Sequence[str] | None = None) -> list[Feature]:
        """Collect the named features (all by default), ordered by feature index."""
        table = self.features.table
        if names is not None:
            table = table.filter(F.col("feature").isin(list(names)))
        limit = int(
            table.sparkSession.conf.get(MAX_FEATURES_SETTING, str(DEFAULT_MAX_FEATURES))
        )
        feature_rows = table.selectExpr(
            "feature_index",
            "feature",
            "column_name",
            "IF(is_indicator, level, NULL)",
            "divisor",
        ).take(limit + 1)
        if len(feature_rows) > limit:
            raise ValueError(
                f"Raise {MAX_FEATURES_SETTING} for a model of over {limit} features."
            )
        return [Feature(*fields) for _, *fields in sorted(feature_rows)]


def _with_moments(
    ordered_df: DataFrame, n_numeric: int, class_sizes: Sequence[int]
) -> DataFrame:
    n = [sql_double(size) for size in class_sizes]
    total = sql_double(sum(class_sizes))
    ss_within_sql = " + ".join(
        f"listed_{c} * (spread_{c} + average_{c} * average_{c} * (1 - share_{c}))"
        for c in (0, 1)
    )
    return ordered_df.selectExpr(
        "*", *[f"nvl(try_divide(listed_{c}, {n[c]}), 0) AS share_{c}" for c in (0, 1)]
    ).selectExpr(
        "column_name",
        "level",
        f"column_no > {n_numeric} AS is_indicator",
        "IF(is_indicator, concat(column_name, '_', level), column_name) AS feature",
        "int(position) AS feature_index",
        "listed_0",
        "listed_1",
        f"{ss_within_sql} AS ss_within",
        f"IF(has_one_value AND listed_0 + listed_1 = {total}, 0,"
        f" try_divide({n[0]} * {n[1]}, {total})"
        " * pow(share_1 * average_1 - share_0 * average_0, 2)) AS ss_between",
        f"sqrt(try_divide(ss_within + ss_between, {total})) AS sd",
        f"IF(sd > 0, double(format_string('{DIVISOR_FORMAT}', sd)), 1) AS divisor",
    )

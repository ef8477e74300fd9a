"""Tests of association between columns. Each test scans the table once for all its columns."""

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df
from holdshort.functions.probability import (
    chi_square_tail,
    f_tail,
    normal_density,
    normal_quantile,
    t_two_sided_tail,
)
from holdshort.functions.scalars import finite, is_binary, quoted
from holdshort.operators.categories import unpivot_categories
from holdshort.operators.quantiles import unpivot_finite_values

# Exclusive upper bound on Cramer's V for each grade; values at or above the last are 'Strong'.
STRENGTH_GRADES = {0.1: "Negligible", 0.2: "Weak", 0.3: "Moderate"}

# Dense contingency tables are built in tiles of about this many levels per side.
_TILE_SIZE = 256
# Absolute correlations above this are treated as perfect, to allow for rounding error.
_PERFECT_CORRELATION = 1 - 1e-14
_PAIR_COLUMNS = ["column_a", "column_b"]


def _count_observed_cells(
    df: DataFrame, columns: Sequence[str], pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return the non-empty cell counts of every pair, rolled up from one group-by on `columns`."""
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_n"))
    string_df = counts_df.withColumns(
        {column: F.col(column).cast("string") for column in columns}
    )
    stack_args = [arg for a, b in pairs for arg in (F.lit(a), F.lit(b), a, b)]
    stacked = F.stack(F.lit(len(stack_args) // 4), *stack_args).alias(
        *_PAIR_COLUMNS, "value_a", "value_b"
    )
    grouped = (
        string_df.select(stacked, "_n")
        .dropna()
        .groupBy(*_PAIR_COLUMNS, "value_a", "value_b")
    )
    return checkpoint(grouped.agg(F.sum("_n").alias("n")))


def _to_symmetric_matrix(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand results for unordered column pairs to all ordered pairs, with n = 0 if missing."""
    ordered_pairs_df = create_local_df(
        results_df.sparkSession,
        [
            (a, b, *sorted((a, b), key=columns.index))
            for a, b in product(columns, repeat=2)
        ],
        "column_a string, column_b string, earlier string, later string",
    )
    renamed_df = results_df.withColumnsRenamed(
        {"column_a": "earlier", "column_b": "later"}
    )
    matrix_df = ordered_pairs_df.join(renamed_df, ["earlier", "later"], "left")
    return matrix_df.drop("earlier", "later").fillna({"n": 0})


def _ensure_row_per_column(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    names_df = create_local_df(
        results_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(results_df, "column_name", "left").fillna({"n": 0})


def contingency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the contingency table of every column pair in long format, including empty cells."""
    cells_df = _count_observed_cells(df, columns, combinations(columns, 2))
    levels_df = checkpoint(
        cells_df.selectExpr(
            *_PAIR_COLUMNS, "stack(2, 'a', value_a, 'b', value_b) AS (side, value)"
        ).distinct()
    )
    tile_counts_df = levels_df.groupBy(*_PAIR_COLUMNS).agg(
        *[
            F.expr(f"int(ceil(count_if(side = '{s}') / {_TILE_SIZE})) AS tiles_{s}")
            for s in "ab"
        ]
    )

    def replicate_across_tiles(side: str, other_side: str) -> DataFrame:
        side_levels_df = levels_df.filter(f"side = '{side}'").join(
            F.broadcast(tile_counts_df), _PAIR_COLUMNS
        )
        return side_levels_df.selectExpr(
            *_PAIR_COLUMNS,
            f"value AS value_{side}",
            f"pmod(hash(value), tiles_{side}) AS tile_{side}",
            f"explode(sequence(0, tiles_{other_side} - 1)) AS tile_{other_side}",
        )

    grid_df = replicate_across_tiles("a", "b").join(
        replicate_across_tiles("b", "a"), [*_PAIR_COLUMNS, "tile_a", "tile_b"]
    )
    join_keys = [*_PAIR_COLUMNS, "value_a", "value_b"]
    return grid_df.join(cells_df, join_keys, "left").selectExpr(
        *join_keys, "nvl(n, 0) AS n"
    )


def chi_square_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's test of independence and Cramer's V for every ordered pair of columns.

    The statistic is n (sum of O^2 / (row total x column total) - 1). Empty cells contribute
    nothing, so they are never materialised. `min_expected` is the smallest expected count; the
    asymptotic p-value is unreliable when it is well below 5. Only `n` is populated for the
    diagonal and for pairs where either column has a single level.
    """
    cells_df = _count_observed_cells(
        df, columns, combinations_with_replacement(columns, 2)
    )
    row_totals_df = cells_df.groupBy(*_PAIR_COLUMNS, "value_a").agg(
        F.expr("sum(n) AS row_total")
    )
    sums_df = (
        cells_df.join(row_totals_df, [*_PAIR_COLUMNS, "value_a"])
        .groupBy(*_PAIR_COLUMNS, "value_b")
        .agg(
            F.expr("sum(n) AS column_total"),
            F.expr("sum(n / row_total * n) AS squares"),
            F.expr("sum(n / row_total) AS row_shares"),
            F.expr("min(row_total) AS least_row_total"),
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.expr("sum(column_total) AS n"),
            F.expr("sum(squares / column_total) - 1 AS phi_square"),
            # Each row's proportions sum to 1, so the total is the contingency table's row count.
            F.expr("bigint(round(sum(row_shares))) AS r"),
            F.expr("count(*) AS c"),
            F.expr(
                "min(least_row_total) / sum(column_total) * min(column_total) AS least"
            ),
        )
    )
    grade_clauses = " ".join(
        f"WHEN cramers_v < {limit}D THEN '{grade}'"
        for limit, grade in STRENGTH_GRADES.items()
    )
    results_df = sums_df.selectExpr(
        "*",
        "column_a != column_b AND least(r, c) > 1 AS testable",
        "IF(testable, n * greatest(phi_square, 0), NULL) AS chi_square",
        "IF(testable, (r - 1) * (c - 1), NULL) AS dof",
        "sqrt(try_divide(chi_square / n, least(r, c) - 1)) AS cramers_v",
    ).selectExpr(
        *_PAIR_COLUMNS,
        "n",
        "chi_square",
        "dof",
        f"{chi_square_tail('chi_square', 'dof')} AS p_value",
        "cramers_v",
        f"CASE {grade_clauses} WHEN testable THEN 'Strong' END AS strength",
        "IF(testable, least, NULL) AS min_expected",
    )
    return _to_symmetric_matrix(results_df, columns)


def correlation_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r and its t-test for every ordered pair, on rows where both are finite."""

    def build_pair_stats(a: str, b: str) -> Column:
        sql_args = f"{quoted(a)}, {quoted(b)}"
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.expr(f"regr_count({sql_args}) AS n"),
            F.expr(
                f"try_divide(regr_sxy({sql_args}), sqrt(regr_sxx({sql_args})) * sqrt(regr_syy({sql_args})))"
                " AS ratio"
            ),
        )

    finite_df = df.select(*[finite(column).alias(column) for column in columns])
    pairs = F.array(
        *[build_pair_stats(a, b) for a, b in combinations_with_replacement(columns, 2)]
    )
    stats_df = finite_df.agg(pairs.alias("pairs")).select(F.inline("pairs"))
    results_df = stats_df.selectExpr(
        *_PAIR_COLUMNS,
        "n",
        f"IF(column_a = column_b OR abs(ratio) > {_PERFECT_CORRELATION}D, signum(ratio), ratio)"
        " AS r",
        "IF(n > 2 AND abs(r) < 1, r * sqrt((n - 2) / (1 - r * r)), NULL) AS t_value",
    ).selectExpr("*", f"{t_two_sided_tail('t_value', 'n - 2')} AS p_value")
    return _to_symmetric_matrix(results_df, columns)


def biserial_correlations(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute the correlation between each numeric column and a binary (0/1) label.

    `point_biserial` is Pearson's r with the label. `biserial` estimates r with a latent normal
    variable that the label is assumed to dichotomise, and is clipped to [-1, 1].
    """
    labelled_df = df.filter(is_binary(label)).withColumn("_label", F.col(label))
    moments_df = (
        unpivot_finite_values(labelled_df, columns, keep=["_label"])
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(value) FILTER (WHERE _label = 0) AS mean_negative"),
            F.expr("avg(value) FILTER (WHERE _label = 1) AS mean_positive"),
            F.expr("avg(_label) AS p"),
            F.expr("stddev_samp(value) AS sd"),
        )
        .selectExpr(
            "*",
            "try_divide(mean_positive - mean_negative, sd) AS gap",
            f"{normal_quantile('p')} AS cut",
        )
        .selectExpr(
            "*", f"try_divide(gap * p * (1 - p), {normal_density('cut')}) AS unclipped"
        )
    )
    coefficients_df = moments_df.selectExpr(
        "column_name",
        "n",
        "mean_negative",
        "mean_positive",
        "IF(abs(unclipped) > 1, signum(unclipped), unclipped) AS biserial",
        "gap * sqrt(try_divide(p * (1 - p) * n, n - 1)) AS point_biserial",
    )
    return _ensure_row_per_column(coefficients_df, columns)


def one_way_anova(df: DataFrame, factors: Sequence[str], response: str) -> DataFrame:
    """Run an F-test per factor for whether the mean response differs between its levels."""
    valid_df = df.withColumn("_response", finite(response)).dropna(subset="_response")
    group_stats_df = checkpoint(
        unpivot_categories(valid_df, factors, keep=["_response"])
        .groupBy("column_name", "category")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("avg(_response) AS mean"),
            F.expr("var_pop(_response) AS variance"),
        )
    )
    grand_means_df = group_stats_df.groupBy("column_name").agg(
        F.expr("sum(size * mean) / sum(size) AS grand")
    )
    sums_df = (
        group_stats_df.join(F.broadcast(grand_means_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.expr("sum(size) AS n"),
            F.expr("count(*) - 1 AS df_between"),
            F.expr("sum(size) - count(*) AS df_within"),
            F.expr("sum(size * pow(mean - grand, 2)) AS ss_between"),
            F.expr("sum(size * variance) AS ss_within"),
        )
    )
    results_df = sums_df.selectExpr(
        "*",
        "try_divide(ss_between, df_between) AS ms_between",
        "try_divide(ss_within, df_within) AS ms_within",
        "try_divide(ms_between, ms_within) AS f_value",
    ).selectExpr("*", f"{f_tail('f_value', 'df_between', 'df_within')} AS p_value")
    return _ensure_row_per_column(results_df, factors).withColumnRenamed(
        "column_name", "factor"
    )

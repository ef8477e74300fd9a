"""Counts and label rates per category."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import exact_ratio_sort_key, is_binary, quoted
from holdshort.operators.ordering import top_per_group
from holdshort.operators.quantiles import exact_quantiles

COMMON_GROUP_QUANTILE = Fraction(3, 4)


def unpivot_categories(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot non-null values into (column_name, category) strings, retaining `keep` columns."""
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {name: F.col(name) for name in columns}
    )
    # A `keep` column may also be unpivoted, so alias it temporarily to avoid a name collision.
    aliases = {f"_kept{i}": name for i, name in enumerate(keep)}
    wide_df = df.select(
        *[F.col(name).alias(alias) for alias, name in aliases.items()],
        *[expr.cast("string").alias(name) for name, expr in exprs.items()],
    )
    long_df = wide_df.unpivot(
        list(aliases), list(map(quoted, exprs)), "column_name", "category"
    )
    return long_df.filter("category IS NOT NULL").withColumnsRenamed(aliases)


def category_frequencies(
    df: DataFrame, columns: Sequence[str], n_top: int = 20
) -> DataFrame:
    """Return each column's most frequent values, summing the rest into a final 'Others' row."""
    counts_df = (
        unpivot_categories(df, columns).groupBy("column_name", "category").count()
    )
    totals_df = counts_df.groupBy("column_name").agg(F.expr("sum(count) AS total"))
    ranked_df = top_per_group(
        counts_df, ["column_name"], [F.desc("count"), "category"], n_top
    )
    top_df = ranked_df.join(F.broadcast(totals_df), "column_name").selectExpr(
        "column_name", "rank", "category", "false AS is_others", "count AS n", "total"
    )
    others_df = (
        top_df.groupBy("column_name", "total")
        .agg(F.expr("total - sum(n) AS n"))
        .filter("n > 0")
        .selectExpr(
            "*", f"{n_top + 1} AS rank", "'Others' AS category", "true AS is_others"
        )
    )
    return top_df.unionByName(others_df).selectExpr(
        "* EXCEPT (total)", "100 * n / total AS percentage"
    )


def rates_by_group(df: DataFrame, dimensions: Sequence[str], label: str) -> DataFrame:
    """Compute the row count, positive count and positive rate per dimension value in one scan."""
    return (
        unpivot_categories(df.filter(is_binary(label)), dimensions, keep=[label])
        .groupBy(F.expr("column_name AS dimension"), F.expr("category AS group_value"))
        .agg(F.expr("count(*) AS n"), F.expr(f"sum({quoted(label)}) AS n_positive"))
        .selectExpr("*", "n_positive / n AS rate")
    )


def compute_common_group_threshold(
    groups: DataFrame, size_col: str, quantile: Fraction = COMMON_GROUP_QUANTILE
) -> float:
    """Return the minimum size of a common group, as an unweighted quantile of group sizes."""
    return exact_quantiles(groups, [size_col], [quantile]).get(size_col, [1.0])[0]


def get_top_and_bottom_groups(
    groups: DataFrame, key_col: str, positives_col: str, size_col: str, n: int = 10
) -> DataFrame:
    """Return the top `n` and bottom `n` groups by rate, with `side` and `rank` columns.

    Ties are broken by key on both sides.
    """
    sides_df = groups.selectExpr(
        "*", "explode(array('highest', 'lowest')) AS side"
    ).selectExpr(
        "*",
        f"IF(side = 'highest', {quoted(positives_col)}, {quoted(size_col)} - {quoted(positives_col)})"
        " AS _towards_side",
    )
    sort_keys = [exact_ratio_sort_key(["_towards_side"], [size_col]).desc(), key_col]
    return top_per_group(sides_df, ["side"], sort_keys, n).drop("_towards_side")

"""Stratified cross-validation folds, assigned without moving all of a label's rows to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import DEFAULT_SEED, quoted, seeded_hash
from holdshort.operators.ordering import NumberedRows, add_row_numbers

N_FOLDS = 5


def _build_stratified_sort_key(label: str) -> Column:
    """Build a numeric key that sorts by label, then by the high bits of `_draw` for 0/1 labels."""
    label_value = F.col(label).cast("long")
    hash_bits = F.shiftright("_draw", 3)
    stride = 2**61
    sentinel = F.when(label_value > 1, 2 * stride).otherwise(-stride)
    return F.when(
        label_value.between(0, 1), label_value * stride + hash_bits
    ).otherwise(sentinel)


def shuffled_folds(
    rows: DataFrame,
    id_col: str,
    label: str,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> NumberedRows:
    """Shuffle the rows within each 0/1 label and assign `fold` round-robin.

    Within a label, fold sizes differ by at most 1. Folds depend only on IDs, labels and the seed.
    """
    hashed_df = rows.withColumn("_draw", seeded_hash("fold", seed, id_col))
    shuffled_df, label_counts = add_row_numbers(
        hashed_df, ["_draw", id_col], label, _build_stratified_sort_key(label)
    )
    folds_df = shuffled_df.selectExpr(
        "* EXCEPT (_draw, position)", f"int(position % {n_folds}) AS fold"
    )
    return NumberedRows(folds_df, label_counts)


def ordered_folds(
    rows: DataFrame, id_col: str, label: str, n_folds: int = N_FOLDS
) -> NumberedRows:
    """Assign `fold` by splitting each 0/1 label's rows evenly into contiguous ID ranges."""
    ordered_df, label_counts = add_row_numbers(rows, [id_col], within=label)
    count_expr = f"IF({quoted(label)} = 1, {label_counts[1]}L, {label_counts[0]}L)"
    fold_expr = f"int(position * {n_folds} DIV {count_expr}) AS fold"
    return NumberedRows(
        ordered_df.selectExpr("* EXCEPT (position)", fold_expr), label_counts
    )

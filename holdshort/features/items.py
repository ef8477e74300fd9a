"""Convert the rows of any table to baskets of `column=value` items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import finite, quoted
from holdshort.operators.quantiles import QUARTILES, exact_quantiles

# Allow for rounding error: values within this tolerance below a quartile count as equal to it.
_BIN_EDGE_TOLERANCE = 1e-9


def make_item(name: str, value: Column) -> Column:
    """Return the item `name=value`, or null if the value is null."""
    return F.concat(F.lit(f"{name}="), value.cast("string"))


def build_quartile_items(df: DataFrame, numeric: Sequence[str]) -> list[Column]:
    """Bin each numeric column into items Q1 to Q4 using its exact quartiles.

    Values on a bin edge go to the upper bin. Null, NaN and infinite values produce no item.
    """
    aliased_df = df.select(
        *(finite(name).alias(f"x{i}") for i, name in enumerate(numeric))
    )
    quartiles = (
        exact_quantiles(aliased_df, aliased_df.columns, QUARTILES) if numeric else {}
    )
    items = []
    for name, alias in zip(numeric, aliased_df.columns):
        if alias in quartiles:
            value = F.col(quoted(name)).cast("double") + _BIN_EDGE_TOLERANCE
            bin_index = sum((value >= edge).cast("int") for edge in quartiles[alias])
            # Indexing four precomputed labels is much cheaper than building a string per row.
            bin_labels = F.lit(
                [f"{name}=Q{index + 1}" for index in range(len(QUARTILES) + 1)]
            )
            items.append(F.when(finite(name).isNotNull(), F.get(bin_labels, bin_index)))
    return items


def build_basket_column(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> Column:
    """Build an item array from quartile-binned numeric values and raw categorical values."""
    categorical_items = [make_item(name, F.col(quoted(name))) for name in categorical]
    return F.array(*build_quartile_items(df, numeric), *categorical_items)

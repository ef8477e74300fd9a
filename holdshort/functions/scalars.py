"""Scalar expression helpers shared by the operators. Columns are passed by name."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Enough optional decimal places to represent the smallest positive double.
_PLAIN_DECIMAL_PATTERN = "0." + "#" * 340


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float | None) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def is_finite(*columns: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite."""
    return F.expr(
        " AND ".join(f"abs({quoted(column)}) < double('inf')" for column in columns)
    )


def finite(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(column)})"
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def is_binary(column: str) -> Column:
    """Return true where a label or prediction is 0 or 1."""
    return F.expr(f"{quoted(column)} IN (0, 1)")


def recode(column: str, labels: Mapping) -> Column:
    """Map each code to its label. Unmapped codes become null."""
    map_args = [F.lit(item) for pair in labels.items() for item in pair]
    return (
        F.try_element_at(F.create_map(*map_args), column) if map_args else F.lit(None)
    )


def composite_key(first_col: str, second_col: str, separator: str = "_") -> Column:
    """Concatenate two string columns into a composite key, which is null if either is null."""
    return F.concat(first_col, F.lit(separator), second_col)


def format_plain_decimal(column: str) -> Column:
    """Format a finite number as its shortest decimal string with no exponent, e.g. 57 or 57.5."""
    value = quoted(column)
    return F.expr(
        f"IF({value} = rint({value}) AND abs({value}) < 1e15, string(bigint({value})),"
        f" format_number({value}, '{_PLAIN_DECIMAL_PATTERN}'))"
    )


def bin_index(column: str, edges: Sequence[float], left_closed: bool = True) -> Column:
    """Return the value's zero-based bin index given `edges`, or null if it is not finite."""
    value = quoted(column)
    comparison = ">=" if left_closed else ">"
    edge_terms = "".join(
        f" + int({value} {comparison} {sql_double(edge)})" for edge in edges
    )
    return F.expr(f"IF(abs({value}) < double('inf'), 0{edge_terms}, NULL)")


def seeded_hash(namespace: str, seed: int, *columns: str) -> Column:
    """Hash the column values to a deterministic pseudorandom 64-bit integer.

    Unlike `rand`, the result is stable across repartitioning and task retries. Different
    namespaces produce independent values.
    """
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *columns)


def seeded_uniform(namespace: str, seed: int, *columns: str) -> Column:
    """Scale `seeded_hash` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(namespace, seed, *columns), 11) / float(
        2**53
    )


def exact_ratio_sort_key(
    numerator: Sequence[str], denominator: Sequence[str]
) -> Column:
    """Build a sort key that orders ratios of count products exactly, without rounding error.

    The key holds the ratio's digits in base 10^12, computed by long division. The numerator and
    denominator may each be a product of up to two counts below 10^13.
    """

    def build_product_sql(count_cols: Sequence[str]) -> str:
        factors = " * ".join(
            f"CAST({quoted(column)} AS DECIMAL(13, 0))" for column in count_cols
        )
        return f"CAST({factors} AS DECIMAL(26, 0))"

    dividend = build_product_sql(numerator)
    divisor = build_product_sql(denominator)
    digits = []
    for _ in range(2 * len(denominator) + 2):
        digits.append(f"{dividend} DIV {divisor}")
        dividend = f"({dividend} % {divisor} * 1000000000000BD)"
    return F.expr(f"array({', '.join(digits)})")

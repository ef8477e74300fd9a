"""Densities, quantiles and tail probabilities. Functions take and return SQL expression strings.

Spark SQL has no special functions, so these call the Commons Math library that ships with Spark.
Reflection is slower than generated code, so apply them to aggregated rows only.
"""

MIN_P_VALUE = 1e-300


def _special_function_sql(class_name: str, method: str, *arguments: str) -> str:
    all_not_null = " AND ".join(f"({argument}) IS NOT NULL" for argument in arguments)
    double_args = ", ".join(f"double({argument})" for argument in arguments)
    call = f"reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args})"
    return f"IF({all_not_null}, double({call}), NULL)"


def flush_to_zero(value: str, threshold: float) -> str:
    """Return SQL that replaces values below `threshold` with 0."""
    return f"IF({value} < {threshold!r}D, 0D, {value})"


def normal_density(x: str, mean: str = "0", sd: str = "1") -> str:
    """Return SQL for the normal probability density (PDF) at `x`."""
    return (
        f"(exp(-pow((({x}) - ({mean})) / ({sd}), 2) / 2) / (({sd}) * sqrt(2 * pi())))"
    )


def normal_quantile(p: str) -> str:
    """Return SQL for the standard normal quantile (inverse CDF) at probability `p`."""
    return f"(sqrt(2) * {_special_function_sql('Erf', 'erfInv', f'2 * ({p}) - 1')})"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return SQL for the upper-tail probability of the chi-square distribution."""
    p_value = _special_function_sql(
        "Gamma", "regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
    )
    return flush_to_zero(p_value, MIN_P_VALUE)


def f_tail(statistic: str, dof_between: str, dof_within: str) -> str:
    """Return SQL for the upper-tail probability of the F distribution."""
    x = f"({dof_within}) / (({dof_within}) + ({dof_between}) * ({statistic}))"
    p_value = _special_function_sql(
        "Beta", "regularizedBeta", x, f"({dof_within}) / 2", f"({dof_between}) / 2"
    )
    return flush_to_zero(p_value, MIN_P_VALUE)


def t_two_sided_tail(statistic: str, dof: str) -> str:
    """Return SQL for the two-sided p-value under Student's t distribution."""
    return f_tail(f"pow({statistic}, 2)", "1", dof)

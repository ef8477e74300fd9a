"""Platt scaling (Platt, 1999): fit a sigmoid that maps classifier scores to probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.functions.scalars import quoted
from holdshort.operators.joins import Lookup

_MAX_PASSES = 200
# A Newton step with a predicted loss reduction below this reaches the optimum, up to rounding.
_CONVERGENCE_TOLERANCE = 1e-11


def fit_platt_calibration(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the slope and intercept that minimize cross-entropy per group, along with the loss.

    `df` must have a 0/1 `label` and a finite `score`. Label smoothing keeps the fit finite even
    for separable scores. Groups with only one distinct label or score are excluded. All groups
    take their damped Newton steps together, with one aggregation per step.
    """
    group_keys = list(map(quoted, groups))
    scores_df = checkpoint(
        df.groupBy(*groups, "score").agg(
            F.expr("count(*) AS cases"), F.expr("sum(label) AS positives")
        )
    )
    initial_df = (
        scores_df.groupBy(*groups)
        .agg(
            F.expr("sum(cases) AS n"),
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(cases * score) / sum(cases) AS centre"),
            F.expr("max(score) - min(score) AS span"),
        )
        .filter("n_positive BETWEEN 1 AND n - 1 AND span > 0")
        .selectExpr(
            "*",
            "named_struct('a', 0D, 'b', ln((n_positive + 1) / (n - n_positive + 1)),"
            " 'step_a', 0D, 'step_b', 0D, 'loss', double('inf'), 'done', false) AS fit",
        )
    )
    state = Lookup.of(initial_df)
    for _ in range(_MAX_PASSES):
        active = state.view(lambda state_df: state_df.filter("NOT fit.done"))
        if active.table.isEmpty():
            break
        sums_df = _compute_loss_and_derivatives(
            active.attach(scores_df, groups, "score", "inner"), groups
        )
        updated_df = _newton_step(state.table.join(sums_df, list(groups), "left"))
        state = Lookup(
            checkpoint(updated_df.select(*initial_df.columns)), state.n_bytes
        )
    else:
        raise RuntimeError(f"Calibration did not converge in {_MAX_PASSES} passes.")
    return state.table.selectExpr(
        *group_keys,
        "n",
        "(fit.a + fit.step_a) / span AS slope",
        "fit.b + fit.step_b - slope * centre AS intercept",
        "fit.loss AS loss",
    )


def _compute_loss_and_derivatives(
    scores_df: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compute the mean loss, gradient and Hessian at each group's proposed parameters."""
    terms_df = scores_df.selectExpr(
        *map(quoted, groups),
        "(score - centre) / span AS x",
        "(fit.a + fit.step_a) * x + fit.b + fit.step_b AS z",
        "1 / (1 + exp(-z)) AS p",
        "cases / n AS weight",
        "(positives * ((n_positive + 1) / (n_positive + 2))"
        " + (cases - positives) / (n - n_positive + 2)) / n AS target",
        "weight * p - target AS residual",
        "weight * p * (1 - p) AS curvature",
    )
    return terms_df.groupBy(*groups).agg(
        F.expr(
            "sum(weight * (greatest(z, 0) + log1p(exp(-abs(z)))) - target * z) AS loss"
        ),
        F.expr("sum(residual * x) AS g_a"),
        F.expr("sum(residual) AS g_b"),
        F.expr("sum(curvature * x * x) AS h_aa"),
        F.expr("sum(curvature * x) AS h_ab"),
        F.expr("sum(curvature) AS h_bb"),
    )


def _newton_step(state_df: DataFrame) -> DataFrame:
    """Accept the step and propose the next if the loss did not increase; otherwise halve it."""
    proposals_df = state_df.selectExpr(
        "*",
        "h_aa * h_bb - h_ab * h_ab AS determinant",
        "try_divide(h_ab * g_b - h_bb * g_a, determinant) AS next_a",
        "try_divide(h_ab * g_a - h_aa * g_b, determinant) AS next_b",
        "-(g_a * next_a + g_b * next_b) / 2 AS gain",
        f"gain < {_CONVERGENCE_TOLERANCE} AS arrived",
    )
    return proposals_df.withColumn(
        "fit",
        F.expr("""
            CASE
                WHEN fit.done THEN fit
                WHEN loss <= fit.loss AND determinant > 0 THEN named_struct(
                    'a', fit.a + fit.step_a, 'b', fit.b + fit.step_b, 'step_a', next_a,
                    'step_b', next_b, 'loss', loss - IF(arrived, gain, 0), 'done', arrived)
                ELSE named_struct(
                    'a', fit.a, 'b', fit.b, 'step_a', fit.step_a / 2, 'step_b', fit.step_b / 2,
                    'loss', fit.loss, 'done', abs(fit.step_a) + abs(fit.step_b) < 1e-12)
            END"""),
    )

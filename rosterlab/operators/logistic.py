"""Fit L2-regularized logistic regressions in parallel, one for each group of a table.

A model is a row: its keys, `n_train`, `intercept`, and `mean_`, `scale_` and `coef_` columns for
every feature. Groups within the task row limit are shuffled once and fitted in a single task.
Larger groups stay distributed, and each Newton step is one aggregation across all of them.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from rosterlab.functions import newton
from rosterlab.functions.newton import (
    LOSS_TOLERANCE_FACTOR,
    MAX_STEPS,
    TOLERANCE,
    fit_block,
    compute_newton_steps,
)
from rosterlab.operators.joins import Dimension
from rosterlab.session import get_max_task_rows
from rosterlab.sources.scratch import materialize, materialize_as_table

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

# A feature with a standard deviation below this is treated as constant and only centred.
_MIN_STDDEV = "1e-9"

HAS_BOTH_LABELS = "n_positive BETWEEN 1 AND n_train - 1"


def scale_expr(stddev: str) -> str:
    """Return a SQL expression for a feature's scale: `stddev`, or 1 if the feature is constant."""
    return f"IF({stddev} < {_MIN_STDDEV}, 1D, {stddev})"


def fit_scaling(
    examples: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Compute `n_train`, `n_positive` and each feature's mean and population stddev per group."""
    agg_exprs = ["count(*) AS n_train", f"count_if({label} = 1) AS n_positive"]
    for feature in features:
        stddev = f"stddev_pop({feature})"
        agg_exprs.append(f"avg({feature}) AS mean_{feature}")
        agg_exprs.append(f"{scale_expr(stddev)} AS scale_{feature}")
    return examples.groupBy(*keys).agg(*map(expr, agg_exprs))


def z_score_expr(feature: str) -> str:
    """Return a SQL expression standardizing `feature` in a row joined to its scaling or model."""
    return f"(({feature} - mean_{feature}) / scale_{feature})"


def probability(features: Sequence[str]) -> str:
    """Return a SQL expression for the predicted probability of a row joined to its model.

    The result is null if a feature or the model is missing.
    """
    terms = " + ".join(
        f"coef_{feature} * {z_score_expr(feature)}" for feature in features
    )
    return f"1 / (1 + exp(-(intercept + {terms})))"


def fit_models(
    examples: DataFrame,
    scaling: Dimension,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
) -> DataFrame:
    """Fit a model for each group with both labels. `scaling` is `fit_scaling` of `examples`."""
    fits_in_task = f"n_train <= {get_max_task_rows(examples.sparkSession)}"
    joined = scaling.join_to(examples, keys).where(HAS_BOTH_LABELS)
    scaled_exprs = [
        *keys,
        *(f"{z_score_expr(feature)} AS {feature}" for feature in features),
        f"double({label}) AS label",
    ]

    fitted = _fit_per_group(
        joined.where(fits_in_task).selectExpr(*scaled_exprs), keys, features
    )
    large_groups = scaling.rows.where(
        f"{HAS_BOTH_LABELS} AND NOT {fits_in_task}"
    ).select(*keys)
    if not large_groups.isEmpty():
        large_group_rows = materialize(
            joined.where(f"NOT {fits_in_task}").selectExpr(*scaled_exprs)
        )

        def evaluate_loss(trials: Dimension) -> DataFrame:
            return _compute_loss_and_derivatives(
                trials.join_to(large_group_rows, keys), keys, features
            )

        fitted = fitted.unionByName(
            fit_distributed(evaluate_loss, large_groups, features, scaling.is_small)
        )
    return build_model_table(fitted, scaling, keys, features)


def build_model_table(
    fitted: DataFrame, scaling: Dimension, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Join fitted `parameters` to `scaling` and expand them into intercept and `coef_` columns."""
    return fitted.join(scaling.hinted, list(keys)).selectExpr(
        "* EXCEPT (parameters, n_positive)",
        "parameters[0] AS intercept",
        *(f"parameters[{i}] AS coef_{name}" for i, name in enumerate(features, 1)),
    )


def _fit_per_group(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    def fit(group: pa.Table) -> pa.Table:
        matrix = np.column_stack([group[feature].to_numpy() for feature in features])
        parameters = fit_block(matrix, group["label"].to_numpy())
        return (
            group.select(list(keys))
            .take([0])
            .append_column("parameters", [[parameters]])
        )

    schema = f"{df.select(*keys).schema.toDDL()}, parameters ARRAY<DOUBLE>"
    return df.groupBy(*keys).applyInArrow(fit, schema)


def fit_distributed(
    evaluate_loss: Callable[[Dimension], DataFrame],
    groups: DataFrame,
    features: Sequence[str],
    can_broadcast: bool,
) -> DataFrame:
    """Fit groups by Newton's method with step halving, iterating each only until it converges.

    Given groups with `trial` parameters, `evaluate_loss` returns their `log_loss`, `gradient` and
    flattened `hessian`. Each iteration scans the examples once and writes one row per group.
    """
    keys, n_params = groups.columns, len(features) + 1

    @pandas_udf("array<double>")
    def compute_step(
        trial: pd.Series,
        best: pd.Series,
        gradient: pd.Series,
        hessian: pd.Series,
        improved: pd.Series,
    ) -> pd.Series:
        """Return a Newton step if the loss improved, otherwise backtrack halfway to `best`."""
        steps = (np.stack(trial) - np.stack(best)) / 2
        if improved.any():
            hessians = np.stack(hessian[improved]).reshape(-1, n_params, n_params)
            steps[improved] = compute_newton_steps(
                np.stack(trial[improved]), np.stack(gradient[improved]), hessians
            )
        return pd.Series(list(steps))

    zeros = f"array_repeat(0D, {n_params})"
    squared_norm = " + ".join(f"trial[{i}] * trial[{i}]" for i in range(1, n_params))
    state = groups.selectExpr(
        "*", f"{zeros} AS trial", f"{zeros} AS best", "double('inf') lowest"
    )
    iterations = []
    for _ in range(MAX_STEPS):
        active_groups = Dimension(state, can_broadcast)
        loss_stats = evaluate_loss(active_groups)
        next_state = (
            loss_stats.join(active_groups.hinted, keys)
            .selectExpr("*", f"log_loss + ({squared_norm}) / 2 AS loss")
            .selectExpr("*", f"loss <= lowest * {LOSS_TOLERANCE_FACTOR!r}D AS downhill")
            .withColumn(
                "step", compute_step("trial", "best", "gradient", "hessian", "downhill")
            )
            .selectExpr(
                *keys,
                "zip_with(trial, step, (t, s) -> t - s) AS trial",
                "IF(downhill, trial, best) AS best",
                "IF(downhill, loss, lowest) AS lowest",
                f"downhill AND forall(step, s -> abs(s) < {TOLERANCE!r}) AS done",
            )
        )
        iterations.append(materialize_as_table(next_state))
        state = iterations[-1].where("NOT done").drop("done")
        if state.isEmpty():
            converged = reduce(DataFrame.union, iterations).where("done")
            return converged.selectExpr(*keys, "trial AS parameters")
    raise ArithmeticError(f"logistic regression did not converge in {MAX_STEPS} steps")


def _compute_loss_and_derivatives(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute each group's log loss, gradient and flattened Hessian at its `trial` parameters."""
    inputs = list(enumerate(["1D", *features]))
    logit = " + ".join(f"trial[{i}] * {value}" for i, value in inputs)
    gradient = [f"sum((chance - label) * {value})" for _, value in inputs]
    # Symmetric entries use identical expressions so that Spark computes each sum once.
    hessian = [
        f"sum(chance * (1 - chance) * {min(row, column)[1]} * {max(row, column)[1]})"
        for row in inputs
        for column in inputs
    ]
    return (
        df.selectExpr("*", f"{logit} AS score")
        .selectExpr("*", "1 / (1 + exp(-score)) AS chance")
        .groupBy(*keys)
        .agg(
            expr(
                "sum(greatest(score, 0) + log1p(exp(-abs(score))) - label * score) AS log_loss"
            ),
            expr(f"array({', '.join(gradient)}) AS gradient"),
            expr(f"array({', '.join(hessian)}) AS hessian"),
        )
    )

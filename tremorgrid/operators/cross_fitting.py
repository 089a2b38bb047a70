"""Out-of-fold predictions from a linear model with per-group intercepts, fitted in one pass over the training data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorgrid.execution import materialize
from tremorgrid.operators.joins import Lookup

FOLDS = 10
_RIDGE_PENALTY = 0.1
# Shrink each group's intercept as if the group had three extra rows with zero residual.
_SMOOTHED_COUNT = "(moment_0_0 + 3)"


def with_held_out_prediction(
    df: DataFrame, fold_key: str, group_col: str, features: Sequence[str], target: str
) -> DataFrame:
    """Add an out-of-fold ``prediction`` and, for comparison, the out-of-fold target mean as ``baseline``.

    ``features`` are non-null SQL expressions. Rows with a null ``target`` are scored but excluded from training.
    Both columns are 0 if there is no training data. Rows are assigned to folds by a hash of ``fold_key``.
    """
    with_fold = df.withColumn("fold", expr(f"int(pmod(xxhash64({fold_key}), {FOLDS}))"))
    predictors = ["1D", *features]
    moments = materialize(
        _out_of_fold_moments(
            with_fold.where(f"({target}) IS NOT NULL"), group_col, [*predictors, target]
        )
    )
    coefficients, baselines = _fit_folds(moments, len(predictors))

    def linear_combination_sql(values: Sequence[str]) -> str:
        return " + ".join(
            f"{_fold_lookup_sql(coefficients[:, i])} * ({value})"
            for i, value in enumerate(values)
        )

    *predictor_sums, target_sum = (
        _moment_column_name(0, i) for i in range(len(predictors) + 1)
    )
    intercepts = moments.selectExpr(
        "fold",
        group_col,
        f"({target_sum} - ({linear_combination_sql(predictor_sums)})) / {_SMOOTHED_COUNT} AS level",
    )
    with_intercept = Lookup.of(intercepts).join(with_fold, ["fold", group_col], "left")
    return with_intercept.selectExpr(
        *df.columns,
        f"{linear_combination_sql(predictors)} + coalesce(level, 0) AS prediction",
        f"{_fold_lookup_sql(baselines)} AS baseline",
    )


def _moment_column_name(i: int, j: int) -> str:
    """Return the column name for the sum of products of two variables. Variable 0 is the constant 1."""
    return f"moment_{min(i, j)}_{max(i, j)}"


def _out_of_fold_moments(
    training_df: DataFrame, group_col: str, variables: Sequence[str]
) -> DataFrame:
    """Compute the regression's sufficient statistics per fold and group: sums of products over all other folds."""
    products = {
        _moment_column_name(i, j): f"({a}) * ({b})"
        for (i, a), (j, b) in product(enumerate(variables), repeat=2)
    }
    return (
        training_df.groupBy(expr("fold AS own_fold"), group_col)
        .agg(*[expr(f"sum({value}) AS {name}") for name, value in products.items()])
        .selectExpr(
            "*", f"explode(array_remove(sequence(0, {FOLDS - 1}), own_fold)) AS fold"
        )
        .groupBy("fold", group_col)
        .agg(*[expr(f"sum({name}) AS {name}") for name in products])
    )


def _fit_folds(
    moments: DataFrame, num_predictors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fold's ridge coefficients and target mean.

    Eliminating the group intercepts leaves one small linear system per fold.
    """
    pairs = product(range(num_predictors + 1), repeat=2)
    entries = [
        f"sum({_moment_column_name(i, j)} - {_moment_column_name(0, i)} * {_moment_column_name(0, j)} / {_SMOOTHED_COUNT})"
        for i, j in pairs
    ]
    systems = moments.groupBy("fold").agg(
        expr(f"array({', '.join(entries)})"),
        expr(
            f"sum({_moment_column_name(0, num_predictors)}) / sum({_moment_column_name(0, 0)})"
        ),
    )
    coefficients = np.zeros((FOLDS, num_predictors))
    baselines = np.zeros(FOLDS)
    for fold, system, baseline in systems.collect():
        matrix = np.reshape(system, (num_predictors + 1, num_predictors + 1))
        coefficients[fold] = np.linalg.solve(
            matrix[:-1, :-1] + _RIDGE_PENALTY * np.eye(num_predictors), matrix[:-1, -1]
        )
        baselines[fold] = baseline
    return coefficients, baselines


def _fold_lookup_sql(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values.tolist())})[fold]"

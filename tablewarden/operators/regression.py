"""Ordinary least squares regression on a few decimal columns, using a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Fit a linear model with an intercept and return a column expression that predicts ``target``.

    Spark aggregates the normal equations as decimals, and the driver solves them with exact fractions. The solver
    has no rounding error, so perfectly collinear features are reliably detected and excluded.
    """
    regressors = ["1", *features]
    terms = list(product(regressors, [*regressors, target]))
    [sums] = df.selectExpr(
        *(f"sum(CAST({a} * {b} AS DECIMAL(38,6)))" for a, b in terms)
    ).collect()
    moments = dict(zip(terms, sums))
    equations = [
        [Fraction(moments[a, b] or 0) for b in (*regressors, target)]
        for a in regressors
    ]

    for i in range(len(regressors)):
        if pivot := equations[i][i]:
            pivot_row = [value / pivot for value in equations[i]]
            equations = [
                [value - row[i] * p for value, p in zip(row, pivot_row)]
                for row in equations
            ]
            equations[i] = pivot_row
    return F.expr(
        " + ".join(
            f"{float(row[-1])!r}D * {name}" for row, name in zip(equations, regressors)
        )
    )

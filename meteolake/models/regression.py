"""Weighted least squares from one aggregation, with the fit returned as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Keeps the normal equations solvable with collinear features; its effect is otherwise negligible.
_RIDGE = 1e-6


def least_squares(
    df: DataFrame, features: Sequence[str], target: str, weight: str = "1D"
) -> Column | None:
    """Fit a linear model with an intercept and return its prediction, or None if ``df`` is empty.

    ``features``, ``target`` and ``weight`` are SQL expressions that must never be null. Only the
    sums of cross products are collected to the driver.
    """
    terms = ["1D", *features]
    dim = len(terms)
    inputs = df.selectExpr(
        *(f"double({term}) AS x{i}" for i, term in enumerate([*terms, target])),
        f"{weight} AS w",
    )
    index_pairs = [(i, j) for i in range(dim) for j in range(i, dim + 1)]
    sums = inputs.selectExpr(*(f"sum(w * x{i} * x{j})" for i, j in index_pairs)).first()
    if sums[0] is None:
        return None
    gram_matrix = np.zeros((dim + 1, dim + 1))
    for (i, j), total in zip(index_pairs, sums, strict=True):
        gram_matrix[i, j] = gram_matrix[j, i] = total / sums[0]
    coefs = np.linalg.solve(
        gram_matrix[:dim, :dim] + _RIDGE * np.eye(dim), gram_matrix[:dim, dim]
    )
    return expr(
        " + ".join(
            f"{coef}D * ({term})" for coef, term in zip(coefs, terms, strict=True)
        )
    )

"""Least-squares fits with several inputs, one for each group of rows.

Means and covariances are partial aggregates, so a group of any size is
combined from partial sums; only its small matrix is solved, in the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Inputs count as collinear when their correlation matrix has a smaller eigenvalue.
COLLINEAR = 1e-10


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _coefficients(inputs: pd.Series, with_target: pd.Series) -> pd.Series:
    """Coefficients for each row's covariance matrix (row after row), or NULL if the inputs are collinear."""
    found = []
    for matrix, target in zip(inputs, with_target):
        target = np.array(target, float)
        matrix = np.array(matrix, float).reshape(len(target), -1)
        scale = np.sqrt(np.diag(matrix))
        if np.all(scale > 0) and np.linalg.eigvalsh(matrix / np.outer(scale, scale))[0] > COLLINEAR:
            found.append(np.linalg.solve(matrix / np.outer(scale, scale), target / scale) / scale)
        else:
            found.append(None)
    return pd.Series(found, dtype=object)


def least_squares(rows: DataFrame, keys: Sequence[str], target: str, inputs: Sequence[str]) -> DataFrame:
    """The keys, ``n``, ``coefficients`` (in the order of ``inputs``), ``intercept`` and ``r2`` of each group.

    ``rows`` must have values everywhere.  Coefficients, intercept and r2 are
    NULL when the inputs are collinear or do not outnumber the rows, r2 also
    when the target does not vary.
    """
    means = [F.avg(c).alias(f"_mean_{c}") for c in (target, *inputs)]
    matrix = F.array(*[F.covar_pop(a, b) for a in inputs for b in inputs])
    fits = rows.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *means,
        matrix.alias("_inputs"),
        F.array(*[F.covar_pop(c, target) for c in inputs]).alias("_with_target"),
        F.var_pop(target).alias("_spread"),
    )
    fits = fits.withColumn("coefficients", F.when(F.col("n") > len(inputs), _coefficients("_inputs", "_with_target")))
    at_means = sum((F.col("coefficients")[i] * F.col(f"_mean_{c}") for i, c in enumerate(inputs)), F.lit(0.0))
    explained = sum((F.col("coefficients")[i] * F.col("_with_target")[i] for i in range(len(inputs))), F.lit(0.0))
    return fits.select(
        *keys,
        "n",
        "coefficients",
        (F.col(f"_mean_{target}") - at_means).alias("intercept"),
        F.when(F.col("_spread") > 0, explained / F.col("_spread")).alias("r2"),
    )

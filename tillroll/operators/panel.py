"""What moves a store's sales once stores and weeks are allowed for.

A regression with a constant for every store and every week.  Store constants
are removed exactly, by taking each store's means off its own rows.  What is
left of the week constants, the factors and the sales is added up as one matrix
of products: its size depends on the number of weeks in the calendar, never on
the number of stores or sales rows, and tasks add up their parts before anything
is exchanged.  Solving that matrix gives the same result as the full regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.drivers import store_week_indicators
from tillroll.operators.forecast import store_week_totals
from tillroll.sources.schemas import INDICATORS, MARKDOWNS

#: Shares of a factor's variation, and eigenvalues, below this count as nothing left.
NOTHING = 1e-10
#: Place of the sales among the columns; the factors come before them and weeks have their day number.
TARGET = -1
#: First column of sums that are no products of two columns: plain squares, and the number of stores.
PLAIN = -1000
FIT = T.StructType([T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("coefficients", "std_errors")])


def store_week_panel(totals: DataFrame, features: DataFrame) -> DataFrame:
    """Sales ``y`` and all indicators of each store and week that has the economic ones.

    A missing markdown counts as 0.
    """
    economic = [c for c in INDICATORS if c not in MARKDOWNS]
    weekly = store_week_totals(totals).select("store_id", "week_date", "y")
    known = weekly.join(store_week_indicators(features, INDICATORS), ["store_id", "week_date"])
    return known.dropna(subset=economic).fillna(0.0, MARKDOWNS)


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products over whole stores: (a, b, value) for all pairs of columns a <= b.

    Also each column's sum of squares before means are taken off, as (PLAIN, a,
    value), and the number of stores, as (PLAIN, PLAIN, value).
    """
    for stores in batches:
        if stores.empty:
            continue
        weeks = np.unique(np.concatenate(stores["weeks"].to_list()))
        width = len(np.asarray(stores["numbers"].iloc[0])) // len(stores["weeks"].iloc[0])
        columns = np.concatenate([np.arange(-width, 0), weeks])
        total = np.zeros((len(columns), len(columns)))
        squares = np.zeros(width)
        for days, numbers in zip(stores["weeks"], stores["numbers"]):
            at = width + np.searchsorted(weeks, days)
            x = np.asarray(numbers, float).reshape(len(days), width)
            squares += np.square(x).sum(axis=0)
            x = x - x.mean(axis=0)
            x -= x.mean(axis=0)
            total[:width, :width] += x.T @ x
            total[:width, at] += x.T
            total[at, at] += 1
            total[np.ix_(at, at)] -= 1 / len(days)
        a, b = np.nonzero(np.triu(total))
        yield pd.DataFrame({"a": columns[a], "b": columns[b], "value": total[a, b]})
        plain = {"a": PLAIN, "b": [*range(-width, 0), PLAIN], "value": [*squares, float(len(stores))]}
        yield pd.DataFrame(plain)


def _solve(a: np.ndarray, b: np.ndarray, value: np.ndarray, rows: int, width: int):
    """Coefficients and standard errors of the factors; None where the data do not determine them."""
    plain = a == PLAIN
    known = dict(zip(b[plain], value[plain]))
    squares, stores = np.array([known[c] for c in range(-width, 0)]), round(known[PLAIN])
    a, b, value = a[~plain], b[~plain], value[~plain]
    columns = np.union1d(np.arange(-width, 0), np.concatenate([a, b]))
    a, b = np.searchsorted(columns, a), np.searchsorted(columns, b)
    m = np.zeros((len(columns), len(columns)))
    m[a, b] = m[b, a] = value
    within, by_week, of_weeks = m[:width, :width], m[:width, width:], m[width:, width:]
    values, vectors = np.linalg.eigh(of_weeks)
    free = values > 1e-12 * max(values.max(initial=0.0), 1.0)
    loads = by_week @ vectors[:, free]
    left = within - (loads / values[free]) @ loads.T
    x, xy, yy = left[:TARGET, :TARGET], left[:TARGET, TARGET], left[TARGET, TARGET]
    own = np.diag(x)
    if np.any(own <= NOTHING * np.diag(within)[:TARGET]) or np.any(own <= NOTHING**2 * squares[:TARGET]):
        return None, None
    scale = np.sqrt(own)
    scaled = x / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] <= NOTHING:
        return None, None
    inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
    coefficients = inverse @ xy
    freedom = rows - stores - int(free.sum()) - len(own)
    if freedom <= 0:
        return coefficients.tolist(), None
    noise = max(yy - coefficients @ xy, 0.0) / freedom
    return coefficients.tolist(), np.sqrt(noise * np.diag(inverse)).tolist()


@F.pandas_udf(FIT)
def _fit(a: pd.Series, b: pd.Series, value: pd.Series, rows: pd.Series, width: pd.Series) -> pd.DataFrame:
    fits = [_solve(*sums) if sums[3] else (None, None) for sums in zip(a, b, value, rows, width)]
    return pd.DataFrame(fits, columns=["coefficients", "std_errors"])


def panel_sales_drivers(totals: DataFrame, features: DataFrame) -> DataFrame:
    """One row per indicator and markdown: coefficient, its standard error and the store-weeks fitted.

    Least squares of store-week sales on all factors, a constant per store and
    one per week.  Where the data do not determine every coefficient, all are
    NULL; without degrees of freedom the standard errors are.  Without any
    store-week the factors are listed with NULLs and 0.
    """
    panel = store_week_panel(totals, features)
    row = F.struct(F.datediff("week_date", F.lit("0001-01-01").cast("date")).alias("week"), F.array(*INDICATORS, "y").alias("numbers"))
    # One row per store and week remains, so a store's list is as long as the calendar at most.
    stores = panel.groupBy("store_id").agg(F.collect_list(row).alias("rows"))
    stores = stores.select(F.col("rows.week").alias("weeks"), F.flatten("rows.numbers").alias("numbers"))
    sums = stores.mapInPandas(_products, "a long, b long, value double").groupBy("a", "b").agg(F.sum("value").alias("value"))
    fit = sums.agg(F.collect_list(F.struct("a", "b", "value")).alias("sums")).crossJoin(panel.agg(F.count("*").alias("store_weeks")))
    fit = fit.select("store_weeks", _fit("sums.a", "sums.b", "sums.value", "store_weeks", F.lit(len(INDICATORS) + 1)).alias("fit"))
    rows = [
        F.struct(
            F.lit(c).alias("factor"),
            F.col("fit.coefficients")[i].alias("coefficient"),
            F.col("fit.std_errors")[i].alias("std_error"),
            "store_weeks",
        )
        for i, c in enumerate(INDICATORS)
    ]
    return fit.select(F.inline(F.array(*rows)))

"""Economic sensitivity, trend and smoothing forecasts, and a covariate model.

Fitting is done with Spark aggregates: least-squares lines per store come from
``regr_slope``/``regr_intercept``; the multi-variable model from one pass of
covariance aggregates, leaving only a 6 x 6 solve on the driver.  Per-store
series are first reduced to one row per (store, week), so windows and fits
never see raw feed rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_present, money_from_cents, safe_divide
from tillroll.functions.lags import with_earlier_weeks
from tillroll.functions.sql_text import CENTS
from tillroll.operators.load import WIDE_CTE, sales_cents

VALUE = "weekly_sales"
EPOCH = "2019-01-04"  # first sales week; elapsed weeks are counted from it
INDICATOR_TERMS = ["fuel_price", "cpi", "unemployment"]


def elapsed_weeks(date_col: str = "week_date", epoch: str = EPOCH):
    """Days from ``epoch`` to the date, divided by 7."""
    return F.datediff(F.col(date_col), F.to_date(F.lit(epoch))) / F.lit(7.0)


def week_totals(clean: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys, week): exact total y and elapsed weeks x."""
    return (
        clean.groupBy(*keys, "week_date")
        .agg(money_from_cents(sales_cents(clean)).alias("y"))
        .withColumn("x", elapsed_weeks())
    )


def weeks_ahead(series: DataFrame, weekly: DataFrame, horizon: int) -> DataFrame:
    """Each row of ``series`` once for every week_date up to ``horizon`` weeks after the latest one of ``weekly``."""
    last = weekly.agg(F.max("week_date")).scalar()
    steps = series.withColumn("_ahead", F.explode(F.sequence(F.lit(7), F.lit(7 * horizon), F.lit(7))))
    return steps.withColumn("week_date", F.date_add(last, F.col("_ahead"))).drop("_ahead")


def store_week_totals(clean: DataFrame) -> DataFrame:
    """One row per (store, week): exact total y and elapsed weeks x."""
    return week_totals(clean, "store_id")


def economic_sensitivity(clean: DataFrame, indicators: list[str] | None = None) -> DataFrame:
    """Per indicator: pairs, OLS slope and intercept of sales on it, correlation, r2.

    One aggregate pass; each indicator only sees rows where both sides are
    present.  Zero variance gives NULL instead of a division error.
    """
    indicators = indicators or INDICATOR_TERMS
    y = F.col(VALUE)
    aggs = []
    for c in indicators:
        both = is_present(VALUE) & is_present(c)
        xv, yv = F.when(both, F.col(c)), F.when(both, y)
        aggs += [
            F.count_if(both).alias(f"{c}__n"),
            F.covar_pop(yv, xv).alias(f"{c}__cov"),
            F.var_pop(xv).alias(f"{c}__vx"),
            F.var_pop(yv).alias(f"{c}__vy"),
            F.avg(xv).alias(f"{c}__mx"),
            F.avg(yv).alias(f"{c}__my"),
        ]
    row = clean.agg(*aggs)
    rows = []
    for c in indicators:
        n, cov, vx, vy = (F.col(f"{c}__{k}") for k in ("n", "cov", "vx", "vy"))
        slope = safe_divide(cov, vx)
        corr = F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
        rows.append(
            F.struct(
                F.lit(c).alias("indicator"),
                n.alias("pairs"),
                slope.alias("slope"),
                (F.col(f"{c}__my") - slope * F.col(f"{c}__mx")).alias("intercept"),
                corr.alias("correlation"),
                (corr * corr).alias("r2"),
            )
        )
    return row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _trend_lines(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_dates"),
        F.regr_intercept("y", "x").alias("a"),
        F.regr_slope("y", "x").alias("b"),
        F.max("week_date").alias("_last"),
    ).where(F.col("_dates") >= 2)


def _store_lines(totals: DataFrame) -> DataFrame:
    return _trend_lines(totals, "store_id")


def trend_forecast(clean: DataFrame, keys: list[str], horizon: int = 13) -> DataFrame:
    """Each series' weekly total for the next ``horizon`` weeks from its straight-line trend.

    A series is one combination of ``keys``; it is fitted by least squares on
    its weekly totals (at least two weeks) and extended weekly from its own
    last week.  The fit is an algebraic aggregate, so a series holding a large
    share of the rows is combined from partial sums across tasks.
    """
    lines = _trend_lines(week_totals(clean, *keys), *keys)
    ahead = lines.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "week_date", F.date_add("_last", F.col("h") * 7)
    )
    return ahead.select(
        *keys, "week_date", (F.col("a") + F.col("b") * elapsed_weeks()).alias("forecast")
    )


def store_trend_forecast(clean: DataFrame, horizon: int = 13) -> DataFrame:
    """Each store's weekly total for the next ``horizon`` weeks from its straight-line trend."""
    return trend_forecast(clean, ["store_id"], horizon)


def dept_trend_forecast(clean: DataFrame, horizon: int = 13) -> DataFrame:
    """Each store-department series extended ``horizon`` weeks by its trend line.

    Departments are the level replenishment is planned at; a store's trend
    can hide departments moving the other way.
    """
    return trend_forecast(clean, ["store_id", "dept_id"], horizon)


def indicator_lagged_correlation(
    clean: DataFrame,
    features: DataFrame,
    max_lag: int = 8,
    indicators: list[str] | None = None,
) -> DataFrame:
    """Correlation of store-week sales with each indicator k weeks earlier.

    For k in 1..``max_lag`` and each indicator, pairs a store's total sales in
    a week with the indicator's value for the same store k weeks before
    (the mean of the present values delivered for that store-week; the
    holiday flag plays no part).  Reports pairs, Pearson correlation (NULL
    below two pairs or with a constant side) and the OLS slope of sales on
    the indicator.

    Each store-week meets the indicators of its earlier weeks in a window over
    its store.
    """
    indicators = indicators or INDICATOR_TERMS
    totals = clean.groupBy("store_id", "week_date").agg(
        money_from_cents(sales_cents(clean)).alias("_y")
    )
    ind = features.groupBy("store_id", "week_date").agg(
        *[F.avg(F.when(is_present(c), F.col(c))).alias(c) for c in indicators]
    )
    pairs = with_earlier_weeks(totals, ind, max_lag)
    aggs = []
    for c in indicators:
        xv = F.col(c)
        yv = F.when(xv.isNotNull(), F.col("_y"))
        aggs += [
            F.count(xv).alias(f"{c}__n"),
            F.covar_pop(yv, xv).alias(f"{c}__cov"),
            F.var_pop(xv).alias(f"{c}__vx"),
            F.var_pop(yv).alias(f"{c}__vy"),
        ]
    per_lag = pairs.groupBy("lag_weeks").agg(*aggs)
    rows = []
    for c in indicators:
        n, cov, vx, vy = (F.col(f"{c}__{k}") for k in ("n", "cov", "vx", "vy"))
        rows.append(
            F.struct(
                F.lit(c).alias("indicator"),
                n.alias("pairs"),
                F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy)).alias("correlation"),
                F.when(n >= 2, safe_divide(cov, vx)).alias("slope"),
            )
        )
    return per_lag.select("lag_weeks", F.explode(F.array(*rows)).alias("r")).select(
        "r.indicator", "lag_weeks", "r.pairs", "r.correlation", "r.slope"
    )


def forecast_holdout_error(clean: DataFrame, cutoff: str = "2023-10-06") -> DataFrame:
    """MAE and MAPE of each store's trend line, fitted before ``cutoff``, on later weeks."""
    totals = store_week_totals(clean)
    cut = F.to_date(F.lit(cutoff))
    lines = _store_lines(totals.where(F.col("week_date") < cut)).select("store_id", "a", "b")
    test = totals.where(F.col("week_date") >= cut).join(lines, "store_id")
    err = F.abs(F.col("y") - (F.col("a") + F.col("b") * F.col("x")))
    return test.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("test_weeks"),
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("y") != 0, err / F.abs(F.col("y")))).alias("mape"),
    )


MODEL_TERMS = ["elapsed_weeks", "is_holiday", "fuel_price", "cpi", "unemployment"]


class CollinearInputs(ValueError):
    """The model's inputs are linearly dependent on the training rows."""


def covariate_sales_model(clean: DataFrame, cutoff: str = "2023-01-06") -> DataFrame:
    """OLS of sales per row on time, holiday and indicators; fitted before ``cutoff``.

    Centered normal equations are built from one pass of ``covar_samp`` and
    ``avg`` aggregates (numerically stable, partial per task).  The solve is
    6 x 6.  Test RMSE is a second aggregate pass with the coefficients as
    literals.
    """
    cut = F.to_date(F.lit(cutoff))
    usable = clean.where(
        is_present(VALUE)
        & F.col("is_holiday").isNotNull()
        & is_present("fuel_price")
        & is_present("cpi")
        & is_present("unemployment")
    ).select(
        F.col(VALUE).alias("y"),
        elapsed_weeks().alias("elapsed_weeks"),
        F.col("is_holiday").cast("double").alias("is_holiday"),
        "fuel_price",
        "cpi",
        "unemployment",
        (F.col("week_date") < cut).alias("_train"),
    )
    train = usable.where("_train")
    names = MODEL_TERMS
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("my")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in names]
    aggs += [F.covar_samp(c, "y").alias(f"cy_{c}") for c in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c_{a}_{b}"))
    stats = train.agg(*aggs).collect()[0]
    n = stats["n"]
    k = len(names)
    if n is None or n <= k:
        raise CollinearInputs(f"{n} training rows cannot determine {k + 1} coefficients")
    cov = np.zeros((k, k))
    for i, a in enumerate(names):
        for j in range(i, k):
            v = stats[f"c_{a}_{names[j]}"]
            cov[i, j] = cov[j, i] = v if v is not None else 0.0
    cy = np.array([stats[f"cy_{c}"] or 0.0 for c in names])
    scale = np.sqrt(np.diag(cov))
    if np.any(scale == 0) or np.linalg.matrix_rank(cov / np.outer(scale, scale), tol=1e-10) < k:
        raise CollinearInputs("inputs are collinear on the training rows")
    beta = np.linalg.solve(cov, cy)
    means = np.array([stats[f"m_{c}"] for c in names])
    intercept = float(stats["my"] - beta @ means)
    coef = {"intercept": intercept, **{c: float(b) for c, b in zip(names, beta)}}

    pred = F.lit(intercept)
    for c in names:
        pred = pred + F.lit(coef[c]) * F.col(c)
    test = usable.where(~F.col("_train")).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("y") - pred, 2))).alias("test_rmse"),
    )
    terms = F.explode(
        F.array(*[F.struct(F.lit(t).alias("term"), F.lit(v).alias("coefficient")) for t, v in coef.items()])
    ).alias("t")
    return test.select(
        terms,
        F.lit(n).cast("long").alias("train_rows"),
        "test_rows",
        "test_rmse",
    ).select("t.term", "t.coefficient", "train_rows", "test_rows", "test_rmse")


def exp_smoothing_forecast(clean: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Next-week forecast of each store's total by simple exponential smoothing.

    level_n = (1-a)^(n-1) y_1 + sum_{t>=2} a (1-a)^(n-t) y_t, the closed form
    of the recursion, so the forecast is a weighted sum: a window numbers each
    store's weeks and one aggregate adds the weighted totals.
    """
    totals = store_week_totals(clean)
    w = Window.partitionBy("store_id").orderBy("week_date")
    whole = Window.partitionBy("store_id")
    t = totals.withColumns({"_t": F.row_number().over(w), "_n": F.count(F.lit(1)).over(whole)})
    keep = F.lit(1.0 - alpha)
    weight = F.when(F.col("_t") == 1, F.pow(keep, F.col("_n") - 1)).otherwise(
        F.lit(alpha) * F.pow(keep, F.col("_n") - F.col("_t"))
    )
    return t.groupBy("store_id").agg(
        F.max("week_date").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum(weight * F.col("y")).alias("forecast"),
    )


def seasonal_naive_forecast(clean: DataFrame, horizon: int = 13, season_days: int = 364) -> DataFrame:
    """Each store's total for the ``horizon`` weeks after the data, from a year earlier."""
    totals = clean.groupBy("store_id", "week_date").agg(sales_cents(clean).alias("_c"))
    last = totals.agg(F.max("week_date")).scalar()
    stores = totals.select("store_id").distinct()
    ahead = stores.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "store_id",
        F.date_add(last, F.col("h") * 7).alias("week_date"),
    ).withColumn("_src", F.date_sub("week_date", season_days))
    src = totals.select("store_id", F.col("week_date").alias("_src"), "_c")
    return ahead.join(src, ["store_id", "_src"], "left").select(
        "store_id", "week_date", money_from_cents(F.col("_c")).alias("forecast")
    )


# Reference SQL (DuckDB) for the queries above; see tillroll.operators.load.WIDE_CTE.
_W = "WITH " + WIDE_CTE
_TOTALS = f"""
t AS (SELECT store_id, week_date, CAST(sum({CENTS}) AS DOUBLE) / 100 AS y,
             date_diff('day', DATE '{EPOCH}', week_date) / 7.0 AS x
      FROM c GROUP BY store_id, week_date)
"""

STORE_TREND_FORECAST_SQL = _W + ", " + _TOTALS + """
, l AS (SELECT store_id, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, max(week_date) AS last
        FROM t GROUP BY store_id HAVING count(*) >= 2)
SELECT store_id, CAST(last + INTERVAL (7 * h) DAY AS DATE) AS week_date,
       a + b * (date_diff('day', DATE '2019-01-04', CAST(last + INTERVAL (7 * h) DAY AS DATE)) / 7.0) AS forecast
FROM l, range(1, 14) r(h)
"""

FORECAST_HOLDOUT_ERROR_SQL = _W + ", " + _TOTALS + """
, l AS (SELECT store_id, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
        FROM t WHERE week_date < DATE '2023-10-06' GROUP BY store_id HAVING count(*) >= 2)
SELECT store_id, count(*) AS test_weeks, avg(abs(y - (a + b * x))) AS mae,
       avg(abs(y - (a + b * x)) / abs(y)) FILTER (WHERE y <> 0) AS mape
FROM t JOIN l USING (store_id) WHERE week_date >= DATE '2023-10-06' GROUP BY store_id
"""

DEPT_TREND_FORECAST_SQL = _W + f"""
, t AS (SELECT store_id, dept_id, week_date, CAST(sum({CENTS}) AS DOUBLE) / 100 AS y,
               date_diff('day', DATE '{EPOCH}', week_date) / 7.0 AS x
        FROM c GROUP BY store_id, dept_id, week_date)
, l AS (SELECT store_id, dept_id, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, max(week_date) AS last
        FROM t GROUP BY store_id, dept_id HAVING count(*) >= 2)
SELECT store_id, dept_id, CAST(last + INTERVAL (7 * h) DAY AS DATE) AS week_date,
       a + b * (date_diff('day', DATE '{EPOCH}', CAST(last + INTERVAL (7 * h) DAY AS DATE)) / 7.0) AS forecast
FROM l, range(1, 14) r(h)
"""

INDICATOR_LAGGED_CORRELATION_SQL = _W + f"""
, t AS (SELECT store_id, week_date, CAST(sum({CENTS}) AS DOUBLE) / 100 AS y FROM c GROUP BY store_id, week_date)
, i AS (SELECT store_id, week_date,
               avg(fuel_price) FILTER (WHERE NOT isnan(fuel_price)) AS fuel_price,
               avg(cpi) FILTER (WHERE NOT isnan(cpi)) AS cpi,
               avg(unemployment) FILTER (WHERE NOT isnan(unemployment)) AS unemployment
        FROM store_week_features GROUP BY store_id, week_date)
, p AS (SELECT t.y, k AS lag_weeks, i.fuel_price, i.cpi, i.unemployment
        FROM t JOIN range(1, 9) r(k) ON TRUE
        JOIN i ON i.store_id = t.store_id AND i.week_date = CAST(t.week_date - INTERVAL (7 * k) DAY AS DATE))
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS indicator, lag_weeks, n AS pairs,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cov / sqrt(vx * vy) END AS correlation,
       CASE WHEN n >= 2 AND vx <> 0 THEN cov / vx END AS slope
FROM (SELECT lag_weeks, count({c}) AS n,
             covar_pop(y, {c}) FILTER (WHERE {c} IS NOT NULL) AS cov,
             var_pop({c}) AS vx,
             var_pop(y) FILTER (WHERE {c} IS NOT NULL) AS vy
      FROM p GROUP BY lag_weeks)
"""
    for c in INDICATOR_TERMS
)

EXP_SMOOTHING_FORECAST_SQL = _W + ", " + _TOTALS + """
SELECT store_id, max(week_date) AS last_week, count(*) AS weeks,
       sum(CASE WHEN k = 1 THEN pow(0.7, nn - 1) ELSE 0.3 * pow(0.7, nn - k) END * y) AS forecast
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY week_date) AS k,
             count(*) OVER (PARTITION BY store_id) AS nn FROM t)
GROUP BY store_id
"""

SEASONAL_NAIVE_FORECAST_SQL = _W + f"""
, t AS (SELECT store_id, week_date, sum({CENTS}) AS s FROM c GROUP BY store_id, week_date)
SELECT st.store_id, CAST((SELECT max(week_date) FROM t) + INTERVAL (7 * h) DAY AS DATE) AS week_date,
       CAST(p.s AS DOUBLE) / 100 AS forecast
FROM (SELECT DISTINCT store_id FROM t) st CROSS JOIN range(1, 14) r(h)
LEFT JOIN t p ON p.store_id = st.store_id
 AND p.week_date = CAST((SELECT max(week_date) FROM t) + INTERVAL (7 * h - 364) DAY AS DATE)
"""

ECONOMIC_SENSITIVITY_SQL = _W + " UNION ALL ".join(
    f"""SELECT '{c}' AS indicator, count(*) AS pairs,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS slope,
       avg(y) - (CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END) * avg(x) AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(y, x) / sqrt(var_pop(x) * var_pop(y)) END AS correlation,
       pow(CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(y, x) / sqrt(var_pop(x) * var_pop(y)) END, 2) AS r2
FROM (SELECT weekly_sales AS y, {c} AS x FROM c WHERE {c} IS NOT NULL AND NOT isnan({c}))
"""
    for c in INDICATOR_TERMS
)

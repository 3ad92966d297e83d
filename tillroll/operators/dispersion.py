"""Volatility, distribution and outlier operators.

Standard deviations use Spark's one-pass, numerically stable aggregates
(``stddev_samp`` divides by n-1, ``stddev_pop`` by n); they combine partial
results across tasks, so a store with a large share of the rows is still
aggregated map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    holiday_label,
    mean_from_cents,
    round_half_away,
    safe_divide,
    sum_cents,
)
from tillroll.functions.sql_text import CENTS
from tillroll.functions.sql_text import mean as _m
from tillroll.functions.sql_text import round_ratio as _rr
from tillroll.operators.load import WIDE_CTE
from tillroll.operators.quantiles import quantiles_of_counts, value_counts

VALUE = "weekly_sales"


def _mean_std(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        mean_from_cents(sum_cents(VALUE), F.count(F.lit(1))).alias("mean_sales"),
        F.stddev_samp(VALUE).alias("std_sales"),
    )


def _with_cv(df: DataFrame) -> DataFrame:
    return df.withColumn("cv", safe_divide(F.col("std_sales"), F.col("mean_sales")))


def store_mean_std(clean: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of sales per row, per store."""
    return _mean_std(clean, "store_id").select("store_id", "mean_sales", "std_sales")


def store_cv(clean: DataFrame) -> DataFrame:
    """Per store: mean, sample std and coefficient of variation (std / mean)."""
    return _with_cv(_mean_std(clean, "store_id")).select(
        "store_id", "mean_sales", "std_sales", "cv"
    )


def top_volatile_stores(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest CV; NULL CV last, ties by smaller store_id."""
    return store_cv(clean).orderBy(F.desc_nulls_last("cv"), F.asc("store_id")).limit(k)


def holiday_cv(clean: DataFrame) -> DataFrame:
    """Mean, sample std and CV for holiday and other weeks."""
    labelled = clean.where(F.col("is_holiday").isNotNull()).withColumn("label", holiday_label())
    return _with_cv(_mean_std(labelled, "label")).select("label", "mean_sales", "std_sales", "cv")


def store_dept_cv(clean: DataFrame) -> DataFrame:
    """Rows, mean, sample std and CV of each store-department series."""
    return _with_cv(_mean_std(clean, "store_id", "dept_id")).select(
        "store_id", "dept_id", "rows", "mean_sales", "std_sales", "cv"
    )


def store_cv_population(wide: DataFrame) -> DataFrame:
    """CV per store from the population std, rounded as the SQL report does.

    cv = round(round(p, 2) / m, 2).  round(p, 2) is a whole number of cents k,
    and m = s / (100 n) for the exact cent sum s, so the ratio is k n / s and
    is rounded exactly.
    """
    g = wide.groupBy("store_id").agg(
        F.stddev_pop(VALUE).alias("_p"),
        sum_cents(VALUE).alias("_s"),
        F.count(F.lit(1)).alias("_n"),
    )
    k = F.round(F.round("_p", 2) * 100).cast("long")
    cv = round_half_away(k.cast("decimal(38,0)") * F.col("_n") * 100, F.col("_s")) / F.lit(100.0)
    return g.select("store_id", cv.alias("cv")).orderBy(F.desc_nulls_last("cv"), F.asc("store_id"))


def _holiday_values(clean: DataFrame) -> DataFrame:
    """How often each sales value occurs per holiday label."""
    labelled = clean.where(F.col("is_holiday").isNotNull()).withColumn("label", holiday_label())
    return value_counts(labelled, VALUE, ["label"])


def _with_fences(quartiles: DataFrame, whisker: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "label",
        "q1",
        "median",
        "q3",
        (F.col("q1") - iqr * whisker).alias("low_fence"),
        (F.col("q3") + iqr * whisker).alias("high_fence"),
    )


def _fences(values: DataFrame, whisker: float) -> DataFrame:
    q = quantiles_of_counts(values, [0.25, 0.5, 0.75], ["label"])
    return _with_fences(q.select("label", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")), whisker)


def holiday_fences(clean: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Quartiles and fences per holiday label, computed exactly and distributed."""
    return _fences(_holiday_values(clean), whisker)


def holiday_box_stats(clean: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Box-plot figures per holiday label: quartiles, whiskers and outlier count.

    Everything comes from the counts of the sales values, so the cleaned table
    is computed once.  The fence table has one row per label, so joining it back
    is a broadcast of two rows.
    """
    values = _holiday_values(clean)
    fences = _fences(values, whisker)
    v = F.col("_v")
    inside = v.between(F.col("low_fence"), F.col("high_fence"))
    ext = (
        values.join(F.broadcast(fences.select("label", "low_fence", "high_fence")), "label")
        .groupBy("label")
        .agg(
            F.min(F.when(inside, v)).alias("_lo"),
            F.max(F.when(inside, v)).alias("_hi"),
            F.sum(F.when(inside, 0).otherwise(F.col("_c"))).alias("outliers"),
        )
    )
    return fences.join(ext, "label").select(
        "label",
        "q1",
        "median",
        "q3",
        F.least(F.col("_lo"), F.col("q1")).alias("low_whisker"),
        F.greatest(F.col("_hi"), F.col("q3")).alias("high_whisker"),
        "outliers",
    )


def holiday_outliers(clean: DataFrame, whisker: float = 1.5, box_stats: DataFrame | None = None) -> DataFrame:
    """C rows strictly outside their holiday group's box-plot fences.

    ``box_stats``: what :func:`holiday_box_stats` returned for the same rows,
    if at hand; the quartiles are then not worked out again.
    """
    fences = holiday_fences(clean, whisker) if box_stats is None else _with_fences(box_stats, whisker)
    fences = fences.select("label", "low_fence", "high_fence")
    labelled = clean.where(F.col("is_holiday").isNotNull()).withColumn("label", holiday_label())
    v = F.col(VALUE)
    return (
        labelled.join(F.broadcast(fences), "label")
        .where((v < F.col("low_fence")) | (v > F.col("high_fence")))
        .select("store_id", "dept_id", "week_date", VALUE, "is_holiday", "loaded_at", "label")
    )


def series_anomalies(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose z-score within their store-department series exceeds ``threshold``.

    Series statistics are a partial aggregate joined back on the series key;
    adaptive execution splits a skewed series across tasks in that join.
    """
    stats = clean.groupBy("store_id", "dept_id").agg(
        mean_from_cents(sum_cents(VALUE), F.count(F.lit(1))).alias("series_mean"),
        F.stddev_samp(VALUE).alias("series_std"),
    ).where(F.col("series_std").isNotNull() & (F.col("series_std") != 0))
    z = (F.col(VALUE) - F.col("series_mean")) / F.col("series_std")
    return (
        clean.select("store_id", "dept_id", "week_date", VALUE, "loaded_at")
        .join(stats, ["store_id", "dept_id"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("store_id", "dept_id", "week_date", VALUE, "loaded_at", "series_mean", "series_std", "z")
    )


def approx_store_sales_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per store (mergeable sketches).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks; rank error is about 1/accuracy of the group size.
    """
    return clean.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(VALUE, [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "store_id",
        "rows",
        F.col("_q")[0].alias("approx_median"),
        F.col("_q")[1].alias("approx_p90"),
    )


def approx_active_series_by_week(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct store-department series per week (HyperLogLog++)."""
    from tillroll.operators.load import drop_missing_sales

    return drop_missing_sales(feed).groupBy("week_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("store_id", "dept_id"), rsd).alias("approx_series"),
    )


# Reference SQL (DuckDB) for the queries above; see tillroll.operators.load.WIDE_CTE.
_W = "WITH " + WIDE_CTE
_LAB = "CASE WHEN is_holiday THEN 'Holiday' ELSE 'Non-Holiday' END"
_MS = f"{_m(f'sum({CENTS})', 'count(*)')} AS mean_sales, stddev_samp(weekly_sales) AS std_sales"

STORE_MEAN_STD_SQL = _W + f"SELECT store_id, {_MS} FROM c GROUP BY store_id"

STORE_CV_SQL = _W + f"""
SELECT *, CASE WHEN mean_sales <> 0 THEN std_sales / mean_sales END AS cv
FROM (SELECT store_id, {_MS} FROM c GROUP BY store_id)
"""

TOP_VOLATILE_STORES_SQL = f"SELECT * FROM ({STORE_CV_SQL}) ORDER BY cv DESC NULLS LAST, store_id LIMIT 10"

HOLIDAY_CV_SQL = _W + f"""
SELECT *, CASE WHEN mean_sales <> 0 THEN std_sales / mean_sales END AS cv
FROM (SELECT {_LAB} AS label, {_MS} FROM c WHERE is_holiday IS NOT NULL GROUP BY 1)
"""

STORE_DEPT_CV_SQL = _W + f"""
SELECT store_id, dept_id, rows, mean_sales, std_sales,
       CASE WHEN mean_sales <> 0 THEN std_sales / mean_sales END AS cv
FROM (SELECT store_id, dept_id, count(*) AS rows, {_MS} FROM c GROUP BY store_id, dept_id)
"""

STORE_CV_POPULATION_SQL = _W + f"""
SELECT store_id, CAST({_rr("CAST(k AS HUGEINT) * n * 100", "s")} AS DOUBLE) / 100 AS cv
FROM (SELECT store_id, sum({CENTS}) AS s, count(*) AS n,
             CAST(round(CAST(CAST(stddev_pop(weekly_sales) AS VARCHAR) AS DECIMAL(38, 20)), 2) * 100 AS BIGINT) AS k
      FROM w GROUP BY store_id)
ORDER BY cv DESC NULLS LAST, store_id
"""

_FENCES = f"""
SELECT label, q[1] AS q1, q[2] AS median, q[3] AS q3,
       q[1] - 1.5 * (q[3] - q[1]) AS lo, q[3] + 1.5 * (q[3] - q[1]) AS hi
FROM (SELECT {_LAB} AS label, quantile_cont(weekly_sales, [0.25, 0.5, 0.75]) AS q
      FROM c WHERE is_holiday IS NOT NULL GROUP BY 1)
"""

HOLIDAY_BOX_STATS_SQL = _W + f"""
, fences AS ({_FENCES}),
labelled AS (SELECT {_LAB} AS label, weekly_sales FROM c WHERE is_holiday IS NOT NULL)
SELECT f.label, f.q1, f.median, f.q3,
       least(min(v.weekly_sales) FILTER (WHERE v.weekly_sales BETWEEN f.lo AND f.hi), f.q1) AS low_whisker,
       greatest(max(v.weekly_sales) FILTER (WHERE v.weekly_sales BETWEEN f.lo AND f.hi), f.q3) AS high_whisker,
       count(*) FILTER (WHERE v.weekly_sales < f.lo OR v.weekly_sales > f.hi) AS outliers
FROM fences f JOIN labelled v ON v.label = f.label
GROUP BY f.label, f.q1, f.median, f.q3
"""

HOLIDAY_OUTLIERS_SQL = _W + f"""
, fences AS ({_FENCES})
SELECT c.store_id, c.dept_id, c.week_date, c.weekly_sales, c.is_holiday, c.loaded_at, f.label
FROM c JOIN fences f ON f.label = (CASE WHEN c.is_holiday THEN 'Holiday' ELSE 'Non-Holiday' END)
WHERE c.is_holiday IS NOT NULL AND (c.weekly_sales < f.lo OR c.weekly_sales > f.hi)
"""

SERIES_ANOMALIES_SQL = _W + f"""
SELECT * FROM (
  SELECT c.store_id, c.dept_id, c.week_date, c.weekly_sales, c.loaded_at, s.series_mean, s.series_std,
         (c.weekly_sales - s.series_mean) / s.series_std AS z
  FROM c JOIN (SELECT store_id, dept_id, {_m(f'sum({CENTS})', 'count(*)')} AS series_mean,
                      stddev_samp(weekly_sales) AS series_std
               FROM c GROUP BY store_id, dept_id) s USING (store_id, dept_id)
  WHERE s.series_std IS NOT NULL AND s.series_std <> 0)
WHERE abs(z) > 3
"""

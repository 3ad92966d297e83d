"""Choosing a forecast method for each series, and making forecasts add up.

A series is the weekly totals of one store, or of one department of a store.
Its totals are brought together once and become a single row with its few
hundred weeks in an array, on which fitting, testing and forecasting are plain
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.forecast import EPOCH, elapsed_weeks, week_totals, weeks_ahead

#: First week of the test period.
CUTOFF = "2023-10-06"
YEAR = 364
#: Mean errors of equal methods differ by rounding only, far below a cent.
TIE_DIGITS = 6
LEAST_ERROR = 0.01


def _at(line: str, week: Column) -> Column:
    """Value of a fitted line at a date; NULL for a series of one date."""
    return F.col(f"{line}.a") + F.col(f"{line}.b") * (F.datediff(week, F.to_date(F.lit(EPOCH))) / F.lit(7.0))


def _smoothed(points: Column, alpha: float) -> Column:
    """Level after the last date of exponential smoothing that starts at the first one."""
    step = lambda level, p: level * F.lit(1 - alpha) + p["y"] * F.lit(alpha)
    return F.aggregate(F.slice(points, 2, F.size(points)), points[0]["y"], step)


def _mean_error(test: Column, forecast: Callable[[Column], Column]) -> Column:
    """Mean absolute error over the test dates; NULL if one has no forecast."""
    return F.aggregate(test, F.lit(0.0), lambda total, p: total + F.abs(p["y"] - forecast(p["week_date"]))) / F.size(test)


def selected_forecasts(
    totals: DataFrame, *keys: str, cutoff: str = CUTOFF, horizon: int = 13, alpha: float = 0.3, weeks: DataFrame | None = None
) -> DataFrame:
    """Forecasts of the method that did best for each series on its dates from ``cutoff`` on.

    Methods: ``trend`` (least-squares line), ``smoothing`` (exponential
    smoothing, the same value for every later week) and ``seasonal`` (the week a
    year earlier).  A method without a forecast for some test date drops out;
    the earlier-named wins a tie.  The winner is fitted again on all dates.
    Series without dates on both sides of ``cutoff`` get no rows.

    ``weeks``: a table with the same latest week_date as ``totals``, if one is
    cheaper to read.

    Returns the keys, week_date (counted from the latest week of all series),
    method, mae, forecast (NULL where ``seasonal`` lacks its week) and trend,
    the value of the line over all dates.
    """
    early, date = F.col("week_date") < F.to_date(F.lit(cutoff)), F.col("week_date")
    weekly = week_totals(totals, *keys)

    def line(where: Column) -> Column:
        y = F.when(where, F.col("y"))
        return F.struct(F.regr_intercept(y, "x").alias("a"), F.regr_slope(y, "x").alias("b"))

    points = lambda where: F.array_sort(F.collect_list(F.when(where, F.struct("week_date", "y"))))
    # The weeks of a series lie in many parts, so half-made fits and arrays would be larger to move than its weeks.
    # A number of parts is given because parts merged by their small compressed size would fill a task's memory.
    parts = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = weekly.select(*keys, "week_date", "y").repartition(parts, *keys).withColumn("x", elapsed_weeks())
    series = together.groupBy(*keys).agg(
        points(early).alias("fit"), points(~early).alias("test"), line(early).alias("fit_line"), line(F.lit(True)).alias("line")
    )
    series = series.where((F.size("fit") > 0) & (F.size("test") > 0)).withColumns(
        {"fit_weeks": F.map_from_entries("fit"), "weeks": F.map_from_entries(F.concat("fit", "test"))}
    )
    a_year_before = lambda weeks, week: F.try_element_at(F.col(weeks), F.date_sub(week, YEAR))
    errors = {
        "trend": _mean_error(F.col("test"), lambda week: _at("fit_line", week)),
        "smoothing": _mean_error(F.col("test"), lambda week: F.col("level")),
        "seasonal": _mean_error(F.col("test"), lambda week: a_year_before("fit_weeks", week)),
    }
    tried = [
        F.struct(F.round(mae, TIE_DIGITS).alias("about"), F.lit(place).alias("place"), F.lit(method).alias("method"), mae.alias("mae"))
        for place, (method, mae) in enumerate(errors.items())
    ]
    best = F.array_min(F.filter(F.array(*tried), lambda t: t["mae"].isNotNull()))
    chosen = series.withColumn("level", _smoothed(F.col("fit"), alpha)).withColumn("best", best)
    ahead = weeks_ahead(chosen.withColumn("level", _smoothed(F.concat("fit", "test"), alpha)), weekly if weeks is None else weeks, horizon)
    forecast = (
        F.when(F.col("best.method") == "trend", _at("line", date))
        .when(F.col("best.method") == "smoothing", F.col("level"))
        .otherwise(a_year_before("weeks", date))
    )
    return ahead.select(*keys, "week_date", "best.method", "best.mae", forecast.alias("forecast"), _at("line", date).alias("trend"))


def store_forecast_selection(totals: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Each store's totals for the next 13 weeks by the method that did best on its recent weeks."""
    return selected_forecasts(totals, "store_id", cutoff=cutoff).drop("trend")


def reconciled_dept_forecast(dept_totals: DataFrame, cutoff: str = CUTOFF, weeks: DataFrame | None = None) -> DataFrame:
    """Department forecasts that add up to their store's forecast, which moves as well.

    The gap between a store's forecast and the sum of its departments is spread
    over all of them in proportion to their squared errors: the least change,
    measured in each series' usual error.  Each total counts for its department
    and for its store, so one pass makes the forecasts of both.  ``weeks``: see
    :func:`selected_forecasts`.
    """
    of_store = F.col("of_store")
    totals = dept_totals.withColumn("of_store", F.explode(F.array(F.lit(False), F.lit(True))))
    totals = totals.withColumn("dept_id", F.when(~of_store, F.col("dept_id")))
    forecasts = selected_forecasts(totals, "store_id", "dept_id", "of_store", cutoff=cutoff, weeks=dept_totals if weeks is None else weeks).select(
        "store_id",
        "dept_id",
        "of_store",
        "week_date",
        F.coalesce("forecast", "trend").alias("base_forecast"),
        F.pow(F.greatest("mae", F.lit(LEAST_ERROR)), 2).alias("error"),
    )
    store_week = Window.partitionBy("store_id", "week_date")
    of_depts = lambda c: F.sum(F.when(~of_store, F.col(c))).over(store_week)
    of_whole = lambda c: F.max(F.when(of_store, F.col(c))).over(store_week)
    share = (of_whole("base_forecast") - of_depts("base_forecast")) / (of_whole("error") + of_depts("error"))
    shared = forecasts.where("store_id IS NOT NULL").withColumns(
        {"share": share, "store_base": of_whole("base_forecast"), "store_error": of_whole("error")}
    )
    return shared.where(~of_store).select(
        "store_id",
        "dept_id",
        "week_date",
        "base_forecast",
        (F.col("base_forecast") + F.col("error") * F.col("share")).alias("forecast"),
        (F.col("store_base") - F.col("store_error") * F.col("share")).alias("store_forecast"),
    )

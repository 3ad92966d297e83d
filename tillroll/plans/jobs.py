"""One job per question, each taking (spark, data_dir).

``data_dir`` holds ``dept_weekly.parquet``, ``store_master.parquet`` and
``store_week_features.parquet``.  W is the wide table (the load's rows) and C
its deduplicated form; each job reads the inputs under their declared
schemas, builds the plan it needs and returns it unevaluated, except where the
job's point is to store something (loads, merges, reports, streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    dispersion,
    drivers,
    forecast,
    history,
    kpis,
    load,
    panel,
    patterns,
    profiling,
    quality,
    selection,
    timeseries,
)
from tillroll.sources.tables import input_paths, read_feed, read_inputs, typed_feed, write_table
from tillroll.workspace import run_dir


def inputs(spark: SparkSession, data_dir: str):
    return read_inputs(spark, data_dir)


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """W: the load's rows, not stored."""
    return load.build_wide(*read_inputs(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """C: W with identical rows kept once."""
    return load.build_clean(*read_inputs(spark, data_dir))


def wide_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sales of W by store, week and holiday flag."""
    return load.wide_totals(*read_inputs(spark, data_dir))


def clean_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sales of C by store, week and holiday flag."""
    return load.clean_totals(*read_inputs(spark, data_dir))


def dept_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sales of C by store, department, week and holiday flag."""
    return load.clean_totals(*read_inputs(spark, data_dir), "dept_id")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, input_paths(data_dir)["dept_weekly"])


# --- scans, enrichment and the wide table ---------------------------------

def typed_feed_scan(spark, data_dir):
    return typed_feed(feed(spark, data_dir))


def drop_missing_sales(spark, data_dir):
    return load.drop_missing_sales(feed(spark, data_dir))


def enrich_with_stores(spark, data_dir):
    f, s, _ = inputs(spark, data_dir)
    return load.enrich_with_stores(f, s)


def enrich_with_features(spark, data_dir):
    f, _, x = inputs(spark, data_dir)
    return load.enrich_with_features(f, x)


def dedupe_weekly_sales(spark, data_dir):
    return clean(spark, data_dir)


def fill_markdowns(spark, data_dir, fill_value: float = 0.0):
    return load.fill_markdowns(wide(spark, data_dir), fill_value)


# --- profiling -------------------------------------------------------------

def loaded_row_count(spark, data_dir):
    return profiling.loaded_row_count(wide_totals(spark, data_dir))


def column_profile(spark, data_dir):
    return profiling.column_profile(wide(spark, data_dir))


def describe_numeric(spark, data_dir):
    return profiling.describe_numeric(wide(spark, data_dir))


def missing_value_counts(spark, data_dir):
    return profiling.missing_value_counts(wide(spark, data_dir))


def duplicate_row_count(spark, data_dir):
    return profiling.duplicate_rows_of_load(*inputs(spark, data_dir))


def preview_rows(spark, data_dir):
    return profiling.preview_rows(wide(spark, data_dir))


# --- load quality ----------------------------------------------------------

def load_quality_summary(spark, data_dir):
    f, s, x = inputs(spark, data_dir)
    return quality.load_quality_summary(f, s, x, load.build_wide(f, s, x))


def dimension_key_duplicates(spark, data_dir):
    _, s, x = inputs(spark, data_dir)
    return quality.dimension_key_duplicates(s, x)


def holiday_flag_mismatch(spark, data_dir):
    f, _, x = inputs(spark, data_dir)
    return quality.holiday_flag_mismatch(f, x)


def feature_coverage_by_store(spark, data_dir):
    f, _, x = inputs(spark, data_dir)
    return quality.feature_coverage_by_store(f, x)


def clean_store_list(spark, data_dir):
    _, s, _ = inputs(spark, data_dir)
    return quality.clean_store_list(s)


# --- KPIs and rankings -----------------------------------------------------

def overall_kpis(spark, data_dir):
    return kpis.overall_kpis(wide_totals(spark, data_dir))


def total_by_date(spark, data_dir):
    return kpis.total_by_date(clean_totals(spark, data_dir))


def mean_by_date(spark, data_dir):
    return kpis.mean_by_date(clean_totals(spark, data_dir))


def mean_by_date_rounded(spark, data_dir):
    return kpis.mean_by_date_rounded(wide_totals(spark, data_dir))


def total_by_store(spark, data_dir):
    return kpis.total_by_store(clean_totals(spark, data_dir))


def holiday_mean(spark, data_dir):
    return kpis.holiday_mean(clean_totals(spark, data_dir))


def top_stores_by_total(spark, data_dir):
    return kpis.top_stores_by_total(clean_totals(spark, data_dir))


def bottom_stores_by_total(spark, data_dir):
    return kpis.bottom_stores_by_total(clean_totals(spark, data_dir))


def top_stores_by_scaled_total(spark, data_dir):
    return kpis.top_stores_by_scaled_total(wide_totals(spark, data_dir))


def top_stores_by_mean(spark, data_dir):
    return kpis.top_stores_by_mean(wide_totals(spark, data_dir))


def total_by_store_type(spark, data_dir):
    return kpis.total_by_store_type(clean(spark, data_dir))


def total_by_dept(spark, data_dir):
    return kpis.total_by_dept(clean(spark, data_dir))


def top_depts_by_total(spark, data_dir):
    return kpis.top_depts_by_total(clean(spark, data_dir))


def top_depts_per_store(spark, data_dir, k: int = 3):
    return kpis.top_depts_per_store(clean(spark, data_dir), k)


def peak_week_by_store(spark, data_dir):
    return kpis.peak_week_by_store(clean_totals(spark, data_dir))


def store_summary(spark, data_dir):
    return kpis.store_summary(clean(spark, data_dir))


def negative_sales_by_store(spark, data_dir):
    return kpis.negative_sales_by_store(clean(spark, data_dir))


def sales_per_square_foot(spark, data_dir):
    return kpis.sales_per_square_foot(clean(spark, data_dir))


def store_dept_share(spark, data_dir):
    return kpis.store_dept_share(clean(spark, data_dir))


def store_concentration(spark, data_dir):
    return kpis.store_concentration(clean_totals(spark, data_dir))


def holiday_lift_by_store(spark, data_dir):
    return kpis.holiday_lift_by_store(clean_totals(spark, data_dir))


def dept_markdown_lift(spark, data_dir):
    return kpis.dept_markdown_lift(clean(spark, data_dir))


def dept_holiday_lift(spark, data_dir):
    return kpis.holiday_lift_by_dept(clean(spark, data_dir))


def store_format_holiday_lift(spark, data_dir):
    return kpis.holiday_lift_by_format(clean(spark, data_dir))


def markdown_lagged_effect(spark, data_dir, max_lag: int = 4):
    f, s, x = inputs(spark, data_dir)
    return kpis.markdown_lagged_effect(load.clean_totals(f, s, x), x, max_lag)


def markdown_presence_effect(spark, data_dir):
    return kpis.markdown_presence_effect(clean(spark, data_dir))


def calendar_rollup(spark, data_dir):
    return kpis.calendar_rollup(clean_totals(spark, data_dir))


def indicator_weekly_means(spark, data_dir):
    _, _, x = inputs(spark, data_dir)
    return kpis.indicator_weekly_means(x)


# --- time series -----------------------------------------------------------

def previous_period_mean(spark, data_dir):
    return timeseries.previous_period_mean(wide_totals(spark, data_dir))


def week_over_week(spark, data_dir):
    return timeseries.week_over_week(wide_totals(spark, data_dir))


def rolling_mean(spark, data_dir):
    return timeseries.rolling_mean(clean_totals(spark, data_dir))


def rolling_std(spark, data_dir):
    return timeseries.rolling_std(clean_totals(spark, data_dir))


def rolling_cv(spark, data_dir):
    return timeseries.rolling_cv(clean_totals(spark, data_dir))


def store_week_over_week(spark, data_dir):
    return timeseries.store_week_over_week(clean_totals(spark, data_dir))


def store_rolling_mean(spark, data_dir):
    return timeseries.store_rolling_mean(clean_totals(spark, data_dir))


def year_over_year_weekly(spark, data_dir):
    return timeseries.year_over_year_weekly(clean_totals(spark, data_dir))


def seasonal_profile(spark, data_dir):
    return timeseries.seasonal_profile(clean_totals(spark, data_dir))


# --- volatility and distribution -------------------------------------------

def store_mean_std(spark, data_dir):
    return dispersion.store_mean_std(clean(spark, data_dir))


def store_cv(spark, data_dir):
    return dispersion.store_cv(clean(spark, data_dir))


def holiday_cv(spark, data_dir):
    return dispersion.holiday_cv(clean(spark, data_dir))


def store_cv_population(spark, data_dir):
    return dispersion.store_cv_population(wide(spark, data_dir))


def top_volatile_stores(spark, data_dir):
    return dispersion.top_volatile_stores(clean(spark, data_dir))


def holiday_box_stats(spark, data_dir):
    return dispersion.holiday_box_stats(clean(spark, data_dir))


def holiday_outliers(spark, data_dir):
    return dispersion.holiday_outliers(clean(spark, data_dir))


def store_dept_cv(spark, data_dir):
    return dispersion.store_dept_cv(clean(spark, data_dir))


def series_anomalies(spark, data_dir, threshold: float = 3.0):
    return dispersion.series_anomalies(clean(spark, data_dir), threshold)


def approx_store_sales_quantiles(spark, data_dir):
    return dispersion.approx_store_sales_quantiles(clean(spark, data_dir))


def approx_active_series_by_week(spark, data_dir):
    return dispersion.approx_active_series_by_week(feed(spark, data_dir))


# --- forecasting and sensitivity -------------------------------------------

def economic_sensitivity(spark, data_dir):
    return forecast.economic_sensitivity(clean(spark, data_dir))


def store_trend_forecast(spark, data_dir, horizon: int = 13):
    return forecast.store_trend_forecast(clean_totals(spark, data_dir), horizon)


def dept_trend_forecast(spark, data_dir, horizon: int = 13):
    return forecast.dept_trend_forecast(dept_totals(spark, data_dir), horizon)


def indicator_lagged_correlation(spark, data_dir, max_lag: int = 8):
    f, s, x = inputs(spark, data_dir)
    return forecast.indicator_lagged_correlation(load.clean_totals(f, s, x), x, max_lag)


def forecast_holdout_error(spark, data_dir, cutoff: str = "2023-10-06"):
    return forecast.forecast_holdout_error(clean_totals(spark, data_dir), cutoff)


def covariate_sales_model(spark, data_dir, cutoff: str = "2023-01-06"):
    return forecast.covariate_sales_model(clean(spark, data_dir), cutoff)


def exp_smoothing_forecast(spark, data_dir, alpha: float = 0.3):
    return forecast.exp_smoothing_forecast(clean_totals(spark, data_dir), alpha)


def seasonal_naive_forecast(spark, data_dir, horizon: int = 13):
    return forecast.seasonal_naive_forecast(clean_totals(spark, data_dir), horizon)


def store_forecast_selection(spark, data_dir, cutoff: str = selection.CUTOFF):
    return selection.store_forecast_selection(clean_totals(spark, data_dir), cutoff)


def reconciled_dept_forecast(spark, data_dir, cutoff: str = selection.CUTOFF):
    sold = load.drop_missing_sales(feed(spark, data_dir))
    return selection.reconciled_dept_forecast(dept_totals(spark, data_dir), cutoff, weeks=sold)


def indicator_store_forecast(spark, data_dir):
    f, s, x = inputs(spark, data_dir)
    return drivers.indicator_store_forecast(load.clean_totals(f, s, x), x)


def store_revenue_drivers(spark, data_dir):
    return drivers.store_revenue_drivers(clean(spark, data_dir))


def panel_sales_drivers(spark, data_dir):
    f, s, x = inputs(spark, data_dir)
    return panel.panel_sales_drivers(load.clean_totals(f, s, x), x)


def store_demand_breaks(spark, data_dir, min_weeks: int = 13):
    return patterns.store_demand_breaks(clean_totals(spark, data_dir), min_weeks)


def store_sales_decomposition(spark, data_dir):
    return patterns.store_sales_decomposition(clean_totals(spark, data_dir))


def store_sales_groups(spark, data_dir, k: int = 4, profiles_path: str | None = None):
    """Group the stores; the groups' mean profiles are stored at ``profiles_path``."""
    stores, profiles = patterns.store_sales_groups(clean_totals(spark, data_dir), k)
    write_table(profiles, profiles_path or run_dir(spark, "sales-group-profiles"))
    return stores


# --- feed history ----------------------------------------------------------

DEFAULT_AS_OF = "2023-07-01 00:00:00+00:00"


def sales_as_of(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    return history.sales_as_of(feed(spark, data_dir), as_of)


def sales_changes_between(
    spark, data_dir, from_time: str = "2023-01-01 00:00:00+00:00", to_time: str = "2024-01-01 00:00:00+00:00"
):
    return history.sales_changes_between(feed(spark, data_dir), from_time, to_time)


def restated_keys(spark, data_dir):
    return history.restated_keys(feed(spark, data_dir))


def restatement_impact_by_week(spark, data_dir):
    return history.restatement_impact_by_week(feed(spark, data_dir))


def late_arrivals(spark, data_dir, late_days: int = 7):
    return history.late_arrivals(feed(spark, data_dir), late_days)


def series_gaps(spark, data_dir):
    return history.series_gaps(feed(spark, data_dir))

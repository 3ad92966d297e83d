"""The two report jobs and ad-hoc SQL over the wide table.

Both reports start from the stored wide table and save every result as its
own Parquet folder, returning one row per saved result with its row count.
The exploratory report deduplicates the wide table once, stores that, and
derives all cleaned-table results from the stored copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators import dispersion, kpis, load, profiling, quality, timeseries
from tillroll.plans.loading import load_wide_table
from tillroll.sources.tables import read_inputs, read_table, write_table
from tillroll.workspace import run_dir

REPORT_SCHEMA = T.StructType(
    [T.StructField("result", T.StringType()), T.StructField("row_count", T.LongType())]
)


def _save_all(spark: SparkSession, out_dir: str, results: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    counts = []
    for name, make in results.items():
        path = f"{out_dir}/{name}"
        write_table(make(), path)
        counts.append((name, read_table(spark, path).count()))
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exploratory report: profiles on W, everything else on C, each result saved."""
    out = out_dir or run_dir(spark, "eda_report")
    load_wide_table(*read_inputs(spark, data_dir), f"{out}/weekly_sales_wide")
    w = read_table(spark, f"{out}/weekly_sales_wide")
    write_table(load.dedupe_rows(w), f"{out}/weekly_sales_clean")
    c = read_table(spark, f"{out}/weekly_sales_clean")
    results = {
        "column_profile": lambda: profiling.column_profile(w),
        "describe_numeric": lambda: profiling.describe_numeric(w),
        "missing_value_counts": lambda: profiling.missing_value_counts(w),
        "duplicate_row_count": lambda: profiling.duplicate_row_count(w, c),
        "total_by_date": lambda: kpis.total_by_date(c),
        "top_stores_by_total": lambda: kpis.top_stores_by_total(c),
        "bottom_stores_by_total": lambda: kpis.bottom_stores_by_total(c),
        "holiday_mean": lambda: kpis.holiday_mean(c),
        "holiday_box_stats": lambda: dispersion.holiday_box_stats(c),
        "holiday_outliers": lambda: dispersion.holiday_outliers(c, box_stats=read_table(spark, f"{out}/holiday_box_stats")),
        "store_cv": lambda: dispersion.store_cv(c),
        "top_volatile_stores": lambda: dispersion.top_volatile_stores(c),
        "holiday_cv": lambda: dispersion.holiday_cv(c),
        "rolling_cv": lambda: timeseries.rolling_cv(c),
    }
    return _save_all(spark, out, results)


def sql_kpi_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """SQL KPI report: audit, preview and six KPIs on the stored W, each saved."""
    out = out_dir or run_dir(spark, "sql_kpi_report")
    f, s, x = read_inputs(spark, data_dir)
    load_wide_table(f, s, x, f"{out}/weekly_sales_wide")
    w = read_table(spark, f"{out}/weekly_sales_wide")
    results = {
        "load_audit": lambda: quality.load_audit_counts(f, s, x, w),
        "preview_rows": lambda: profiling.preview_rows(w),
        "overall_kpis": lambda: kpis.overall_kpis(w),
        "top_stores_by_scaled_total": lambda: kpis.top_stores_by_scaled_total(w),
        "top_stores_by_mean": lambda: kpis.top_stores_by_mean(w),
        "mean_by_date_rounded": lambda: kpis.mean_by_date_rounded(w),
        "week_over_week": lambda: timeseries.week_over_week(w),
        "store_cv_population": lambda: dispersion.store_cv_population(w),
    }
    return _save_all(spark, out, results)


WIDE_VIEW = "weekly_sales"

EXAMPLE_STATEMENT = """
SELECT store_id,
       count(*)                                        AS rows,
       CAST(sum(CAST(round(weekly_sales * 100) AS BIGINT)) AS DOUBLE) / 100 AS total
FROM weekly_sales
GROUP BY store_id
"""


def run_sql(spark: SparkSession, wide: DataFrame, statement: str, view: str = WIDE_VIEW) -> DataFrame:
    """Answer ``statement`` with the wide table visible as the view ``view``."""
    wide.createOrReplaceTempView(view)
    return spark.sql(statement)


def sql_query(
    spark: SparkSession, data_dir: str, statement: str = EXAMPLE_STATEMENT, table_path: str | None = None
) -> DataFrame:
    """A user's SQL over the wide table (by default: rows and total per store).

    ``table_path``: a wide table stored by an earlier load, read instead of
    joining the inputs again.
    """
    wide = read_table(spark, table_path) if table_path else load.build_wide(*read_inputs(spark, data_dir))
    return run_sql(spark, wide, statement)

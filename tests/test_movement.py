"""Large tables are moved between tasks no more often than a job needs."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tillroll.operators import dispersion, load
from tillroll.operators.forecast import week_totals
from tillroll.operators.selection import reconciled_dept_forecast
from tillroll.sources.schemas import FEATURE_SCHEMA, FEED_SCHEMA, STORE_SCHEMA


def _moves(df, column):
    """Keys of the shuffles in the plan that deal rows out by ``column``."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in lines if "Exchange hashpartitioning(" in line and column in line.split("ENSURE_REQUIREMENTS")[0]]


def _inputs(spark):
    return [spark.createDataFrame([], schema) for schema in (FEED_SCHEMA, STORE_SCHEMA, FEATURE_SCHEMA)]


def test_department_totals_move_the_feed_once(spark):
    weekly = week_totals(load.clean_totals(*_inputs(spark), "dept_id"), "store_id", "dept_id")
    assert not _moves(weekly, "dept_id")


def test_reconciled_forecast_keeps_the_parts_of_the_feed_small(spark):
    forecast = reconciled_dept_forecast(load.clean_totals(*_inputs(spark), "dept_id"))
    assert "REPARTITION_BY_NUM" in forecast._jdf.queryExecution().executedPlan().toString()


def test_reconciled_forecast_reads_no_moved_table_twice(spark):
    totals = load.clean_totals(*_inputs(spark), "dept_id")
    weeks = spark.createDataFrame([(dt.date(2023, 12, 29),)], "week_date date")
    plan = reconciled_dept_forecast(totals, weeks=weeks)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("REPARTITION_BY_NUM")[0]
    # The feed by store and week, then its weekly totals by series.
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_a_larger_feed_is_dealt_out_in_more_parts(spark):
    _, stores, features = _inputs(spark)
    feed = spark.range(5_000_000).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA])
    plan = load.clean_totals(feed, stores, features, "dept_id")._jdf.queryExecution().logical().toString()
    parts = [int(n) for n in re.findall(r"RepartitionByExpression .*?, (\d+)", plan)]
    assert parts == [20]


def test_outliers_from_known_quartiles_equal_those_worked_out(spark):
    day, at = dt.date(2023, 1, 6), dt.datetime(2023, 1, 8)
    rows = [(1, d, day, float(v), d % 2 == 0, at) for d, v in enumerate([5, 6, 7, 8, 9, 10, 11, 12, 500, -900])]
    clean = spark.createDataFrame(rows, FEED_SCHEMA)
    box = dispersion.holiday_box_stats(clean)
    found = dispersion.holiday_outliers(clean, box_stats=box).collect()
    assert found and sorted(found) == sorted(dispersion.holiday_outliers(clean).collect())

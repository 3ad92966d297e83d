"""Known answers of jobs that store the load, query a stored one or read it from text."""

from statistics import stdev

import pytest

from tests.fixtures import FACT, frames
from tillroll.operators import dispersion, load, profiling, quality
from tillroll.plans import jobs, reports
from tillroll.sources.tables import read_table


@pytest.fixture()
def data_dir(spark, scratch):
    for name, df in zip(["dept_weekly", "store_master", "store_week_features"], frames(spark)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_duplicates_without_joining_rows(spark, data_dir):
    assert jobs.duplicate_row_count(spark, data_dir).first()["duplicate_rows"] == 1


def test_column_profile(spark):
    got = {r["column_name"]: (r["position"], r["data_type"], r["present"]) for r in profiling.column_profile(load.build_wide(*frames(spark))).collect()}
    assert got["store_id"] == (1, "bigint", 10) and got["weekly_sales"] == (4, "double", 10)
    assert got["store_type"][2] == 9 and got["cpi"][2] == 2 and got["markdown1"][2] == 0


def test_describe(spark):
    got = {r["column_name"]: tuple(r)[1:] for r in profiling.describe_numeric(load.build_wide(*frames(spark))).collect()}
    count, mean, std, low, *quartiles, high = got["weekly_sales"]
    assert (count, mean, low, quartiles, high) == (10, 330, -10, [52.5, 150, 275], 2000)
    assert std == pytest.approx(stdev(r[3] for r in FACT if r[3] is not None))
    assert got["store_size"][0] == 9 and got["markdown1"] == (0, *[None] * 7) and got["week_date"][2] is None


def test_approximate_quantiles(spark):
    got = {r["store_id"]: tuple(r)[1:] for r in dispersion.approx_store_sales_quantiles(load.build_clean(*frames(spark))).collect()}
    assert got[1] == (5, 200, 400)


def test_report_saves_its_results(spark, data_dir):
    out = f"{data_dir}/report"
    rows = {r["result"]: r["row_count"] for r in reports.eda_report(spark, data_dir, out).collect()}
    assert rows["total_by_date"] == 5 and rows["holiday_outliers"] == 1
    assert sorted(r["total"] for r in read_table(spark, f"{out}/total_by_date").collect()) == [0, 150, 190, 360, 2400]
    assert read_table(spark, f"{out}/duplicate_row_count").first()["duplicate_rows"] == 1


def test_store_list_without_stray_white_space(spark):
    rows = [(1, "\ta \n", 10), (1, "A", 12), (2, " ", None), (3, None, 5)]
    stores = spark.createDataFrame(rows, "store_id long, store_type string, store_size long")
    assert sorted(tuple(r) for r in quality.clean_store_list(stores).collect()) == [(1, "A", 12, 2), (2, None, None, 1), (3, None, 5, 1)]

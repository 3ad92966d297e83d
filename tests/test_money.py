"""Sums and rounding of money on hand-made rows, beyond the 64-bit limit too."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.exprs import normalized_store_type, round_half_away, sum_cents
from tillroll.operators import kpis

W = dt.date(2023, 1, 6)


def test_sum_beyond_64_bits(spark):
    # 9e13 dollars a row: 2000 rows are twice what fits in 64 bits of cents
    df = spark.range(2000).select(F.lit(9e13).alias("weekly_sales"), (F.col("id") % 2 == 0).alias("is_holiday"), F.lit(W).alias("week_date"))
    assert df.agg(sum_cents("weekly_sales")).first()[0] == Decimal(9 * 10**15 * 2000)
    row = kpis.overall_kpis(df).first()
    assert row["mean_sales"] == 9e13 and row["total_billions"] == 9e13 * 2000 / 1e9
    assert {r["mean_sales"] for r in kpis.holiday_mean(df).collect()} == {9e13}


def test_signs_and_ties(spark):
    df = spark.createDataFrame([(-1234567.89,), (0.01,), (1234567.88,), (None,)], "v double")
    assert df.agg(sum_cents("v")).first()[0] == 0
    got = spark.range(1).select(round_half_away(F.lit(-15), F.lit(10)), round_half_away(F.lit(15), F.lit(10)), round_half_away(F.lit(1), F.lit(0))).first()
    assert tuple(got) == (-2, 2, None)


def test_store_type_loses_all_white_space(spark):
    df = spark.createDataFrame([("\tb\r\n",), (" C ",), ("\n",), (None,)], "store_type string")
    assert [r[0] for r in df.select(normalized_store_type()).collect()] == ["B", "C", None, None]


def test_dept_markdown_lift(spark):
    nan = float("nan")
    rows = [(1, 10.0, 5.0, None), (1, 20.0, None, 0.0), (1, 10.0, None, nan), (2, 7.0, None, None), (3, 5.0, 1.0, None), (3, 0.0, nan, None)]
    df = spark.createDataFrame(rows, "dept_id long, weekly_sales double, markdown1 double, markdown2 double")
    df = df.withColumns({f"markdown{k}": F.lit(None).cast("double") for k in (3, 4, 5)})
    got = {r["dept_id"]: tuple(r)[1:] for r in kpis.dept_markdown_lift(df).collect()}
    assert got == {1: (15.0, 10.0, 0.5), 2: (None, 7.0, None), 3: (5.0, 0.0, None)}


def test_store_concentration_over_ranges(spark):
    df = spark.createDataFrame([(s, float(100 - s // 2)) for s in range(40)], "store_id long, weekly_sales double")
    got = sorted(kpis.store_concentration(df).collect(), key=lambda r: r["rank"])
    assert [r["store_id"] for r in got] == [*range(40)] and [r["rank"] for r in got] == [*range(1, 41)]
    assert abs(got[-1]["cumulative_share"] - 1) < 1e-12 and got[0]["share"] == got[0]["cumulative_share"]

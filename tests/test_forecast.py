"""Forecasts and models against brute-force computations on the same rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import forecast
from tillroll.sources.schemas import WIDE_SCHEMA

EPOCH = dt.date(2019, 1, 4)


def wide_rows(spark, rows):
    full = [
        (s, dpt, d, v, h, dt.datetime(2020, 1, 1), "A", 1000, fuel, None, None, None, None, None, cpi, unemp)
        for (s, dpt, d, v, h, fuel, cpi, unemp) in rows
    ]
    return spark.createDataFrame(full, WIDE_SCHEMA)


def series(store, n, f, start=0):
    return [(store, 1, EPOCH + dt.timedelta(days=7 * (start + i)), f(i), i % 5 == 0, 3.0 + 0.01 * i, 200.0 + (i % 7), 5.0 + (i % 3)) for i in range(n)]


def test_exp_smoothing_matches_recursion(spark):
    ys = [100.0, 80.5, 120.25, 90.0, 60.0, 130.75]
    df = wide_rows(spark, series(7, len(ys), lambda i: ys[i]))
    got = forecast.exp_smoothing_forecast(df, alpha=0.3).first()
    level = ys[0]
    for y in ys[1:]:
        level = 0.3 * y + 0.7 * level
    assert got["forecast"] == pytest.approx(level, rel=1e-12) and got["weeks"] == len(ys)


def test_trend_forecast_matches_polyfit(spark):
    ys = [10.0, 12.5, 15.25, 13.0, 19.75, 21.0]
    df = wide_rows(spark, series(1, len(ys), lambda i: ys[i], start=3))
    got = forecast.store_trend_forecast(df, horizon=2).orderBy("week_date").collect()
    x = np.arange(3, 3 + len(ys), dtype=float)
    b, a = np.polyfit(x, ys, 1)
    assert [r["forecast"] for r in got] == pytest.approx([a + b * (x[-1] + 1), a + b * (x[-1] + 2)], rel=1e-9)
    assert got[0]["week_date"] == EPOCH + dt.timedelta(days=7 * (3 + len(ys)))


def test_one_date_store_gets_no_trend(spark):
    df = wide_rows(spark, series(1, 1, lambda i: 5.0))
    assert forecast.store_trend_forecast(df).count() == 0


def test_covariate_model_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(120):
        d = EPOCH + dt.timedelta(days=7 * i)
        fuel, cpi, un = 3 + rng.random(), 200 + 10 * rng.random(), 4 + 3 * rng.random()
        h = bool(i % 9 == 0)
        y = round(1000 + 2 * i + 50 * h - 30 * fuel + 0.5 * cpi - 20 * un + rng.normal(0, 5), 2)
        rows.append((1, i, d, y, h, fuel, cpi, un))
    df = wide_rows(spark, rows)
    cutoff = EPOCH + dt.timedelta(days=7 * 100)
    got = {r["term"]: r for r in forecast.covariate_sales_model(df, cutoff.isoformat()).collect()}
    train = [r for r in rows if r[2] < cutoff]
    X = np.array([[1, (r[2] - EPOCH).days / 7, float(r[4]), r[5], r[6], r[7]] for r in train])
    beta = np.linalg.lstsq(X, np.array([r[3] for r in train]), rcond=None)[0]
    for name, b in zip(["intercept", "elapsed_weeks", "is_holiday", "fuel_price", "cpi", "unemployment"], beta):
        assert got[name]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-6)
    assert got["cpi"]["train_rows"] == 100 and got["cpi"]["test_rows"] == 20


def test_collinear_inputs_fail(spark):
    rows = [(1, i, EPOCH + dt.timedelta(days=7 * i), float(i), False, 3.0, 200.0, 5.0) for i in range(30)]
    with pytest.raises(forecast.CollinearInputs):
        forecast.covariate_sales_model(wide_rows(spark, rows), "2030-01-01")


def test_economic_sensitivity_matches_numpy(spark):
    rows = series(1, 40, lambda i: 100.0 + 3 * i + (i % 4))
    rows.append((2, 1, EPOCH, float("nan"), False, 3.5, 210.0, 6.0))
    rows.append((2, 2, EPOCH, 50.0, False, None, None, None))
    df = wide_rows(spark, rows)
    got = {r["indicator"]: r for r in forecast.economic_sensitivity(df).collect()}
    ok = [r for r in rows if r[3] == r[3] and r[5] is not None]
    y = np.array([r[3] for r in ok])
    for name, k in (("fuel_price", 5), ("cpi", 6), ("unemployment", 7)):
        x = np.array([r[k] for r in ok])
        slope, intercept = np.polyfit(x, y, 1)
        assert got[name]["pairs"] == len(ok)
        assert got[name]["slope"] == pytest.approx(slope, rel=1e-8)
        assert got[name]["intercept"] == pytest.approx(intercept, rel=1e-8)
        assert got[name]["correlation"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-8)


def test_seasonal_naive(spark):
    rows = series(4, 60, lambda i: float(i))
    df = wide_rows(spark, rows)
    got = forecast.seasonal_naive_forecast(df, horizon=3).orderBy("week_date").collect()
    # the week 52 weeks before L + 7h is index 59 + h - 52
    assert [r["forecast"] for r in got] == [8.0, 9.0, 10.0]
    assert df.where(F.col("weekly_sales") < 0).count() == 0

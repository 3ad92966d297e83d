"""The panel regression against the full regression with a column for every store and week."""

import collections
import datetime as dt

import numpy as np
import pytest

from tests.test_series_queries import made_up_totals, weekly
from tests.oracle_compare import duck
from tillroll.operators import panel
from tillroll.plans import jobs
from tillroll.sources.schemas import FEATURE_SCHEMA, INDICATORS

MARKDOWN = [c.startswith("markdown") for c in INDICATORS]
DAY = dt.date(2021, 1, 1)


def full_regression(sales, indicators):
    """{factor: (coefficient, standard error)} and the number of store-weeks."""
    rows = []
    for (store, week), y in sales.items():
        values = [0.0 if m and v is None else v for v, m in zip(indicators.get((store, week), [None] * 8), MARKDOWN)]
        if None not in values:
            rows.append((store, week, y, values))
    stores, weeks = (sorted({r[i] for r in rows}) for i in (0, 1))
    dummies = [[float(r[0] == s) for s in stores] + [float(r[1] == w) for w in weeks] for r in rows]
    x = np.array([r[3] for r in rows], float)
    scale = x.std(axis=0)
    x = np.hstack([(x - x.mean(axis=0)) / scale, dummies])
    y = np.array([r[2] for r in rows])
    inverse = np.linalg.pinv(x.T @ x, rcond=1e-11, hermitian=True)
    beta = inverse @ x.T @ y
    freedom = len(rows) - np.linalg.matrix_rank(x)
    noise = np.square(y - x @ beta).sum() / freedom
    return {c: (beta[i] / scale[i], np.sqrt(noise * inverse[i, i]) / scale[i]) for i, c in enumerate(INDICATORS)}, len(rows)


def compare(result, want, n):
    got = {r["factor"]: tuple(r)[1:] for r in result.collect()}
    assert list(got) == INDICATORS
    for factor, (coefficient, error) in want.items():
        assert got[factor] == (pytest.approx(coefficient, rel=1e-6), pytest.approx(error, rel=1e-6), n), factor


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drivers_of_the_supplied_stores(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    sales = {(store, week): y for (store,), weeks in weekly(con, "store_id").items() for week, y in weeks.items()}
    found = collections.defaultdict(lambda: [set() for _ in INDICATORS])
    for store, week, *values in con.execute(f"SELECT store_id, week_date, {', '.join(INDICATORS)} FROM store_week_features").fetchall():
        for seen, v in zip(found[store, week], values):
            seen |= {v} if v is not None and v == v else set()
    means = {k: [sum(sorted(s)) / len(s) if s else None for s in sets] for k, sets in found.items()}
    compare(jobs.panel_sales_drivers(spark, f"{data_root}/{folder}"), *full_regression(sales, means))


def made_up_panel(spark, change=lambda week, values: values):
    """Six stores that each miss some weeks, with random indicators."""
    rng = np.random.default_rng(5)
    sales, indicators = collections.defaultdict(dict), {}
    for store in range(6):
        for i in range(20):
            week = DAY + dt.timedelta(days=7 * i)
            values = change(i, rng.normal(size=8).tolist())
            indicators[store, week] = values
            if (store + i) % 5:
                sales[store][week] = round(1000 * store + 50 * i + 30 * values[0] - 9 * values[7] + rng.normal(), 2)
    rows = [(s, w, *v, False) for (s, w), v in indicators.items()]
    return sales, indicators, spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_lasting_differences_between_stores_change_nothing(spark):
    sales, indicators, features = made_up_panel(spark)
    want, n = full_regression({(s, w): y for s, weeks in sales.items() for w, y in weeks.items()}, indicators)
    assert want["fuel_price"][0] == pytest.approx(30, abs=1)
    compare(panel.panel_sales_drivers(made_up_totals(spark, sales), features), want, n)
    sales[3] = {w: y + 70000 for w, y in sales[3].items()}
    compare(panel.panel_sales_drivers(made_up_totals(spark, sales), features), want, n)


def test_undetermined_coefficients_are_null(spark):
    # The first indicator is the same in all stores, so the week constants take its place.
    sales, _, features = made_up_panel(spark, lambda week, values: [3.1 + week / 7, *values[1:]])
    rows = panel.panel_sales_drivers(made_up_totals(spark, sales), features).collect()
    assert [tuple(r)[1:] for r in rows] == [(None, None, sum(map(len, sales.values())))] * 8
    none = panel.panel_sales_drivers(made_up_totals(spark, sales).limit(0), features).collect()
    assert [tuple(r) for r in none] == [(c, None, None, 0) for c in INDICATORS]


def test_no_standard_error_without_degrees_of_freedom(spark):
    # Two stores over nine weeks: 18 rows for 2 + 9 - 1 constants and eight factors.
    sales, _, features = made_up_panel(spark)
    weeks = [DAY + dt.timedelta(days=7 * i) for i in range(9)]
    rows = panel.panel_sales_drivers(made_up_totals(spark, {s: {w: 10.0 * s + w.day for w in weeks} for s in (0, 1)}), features).collect()
    assert all(r["coefficient"] is not None and r["std_error"] is None and r["store_weeks"] == 18 for r in rows)

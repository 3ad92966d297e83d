"""Forecast choice, regressions, breaks, decomposition and grouping against plain Python on weekly totals.

The totals come from a DuckDB statement over the supplied tables and from
small series made up for the tests.
"""

import collections
import datetime as dt
import itertools
import math
import statistics

import numpy as np
import pytest

from tests.oracle_compare import duck
from tillroll.functions import clustering
from tillroll.functions.sql_text import CENTS
from tillroll.operators import  selection
from tillroll.operators.load import WIDE_CTE
from tillroll.plans import jobs

EPOCH, CUT, WEEK, YEAR = dt.date(2019, 1, 4), dt.date(2023, 10, 6), dt.timedelta(days=7), dt.timedelta(days=364)
FOLDERS = ["sf0.01", "odd"]


def weekly(con, *keys):
    names = ", ".join(keys)
    rows = con.execute(
        f"WITH {WIDE_CTE} SELECT {names}, week_date, CAST(sum({CENTS}) AS DOUBLE) / 100 FROM c GROUP BY {names}, week_date"
    ).fetchall()
    series = collections.defaultdict(dict)
    for *key, week, total in rows:
        series[tuple(key)][week] = total
    return series


def made_up_totals(spark, series):
    """Totals by store and week as the load gives them, from {store: {week: dollars}}."""
    rows = [(s, w, False, 1, round(100 * y)) for s, weeks in series.items() for w, y in weeks.items()]
    return spark.createDataFrame(rows, "store_id long, week_date date, is_holiday boolean, rows long, cents long")


def line(weeks, week):
    x = np.array([(d - EPOCH).days / 7 for d in weeks])
    y = np.array(list(weeks.values()))
    slope = ((x - x.mean()) * (y - y.mean())).sum() / np.square(x - x.mean()).sum()
    return y.mean() + slope * ((week - EPOCH).days / 7 - x.mean())


def smooth(weeks):
    values = [weeks[d] for d in sorted(weeks)]
    level = values[0]
    for y in values[1:]:
        level = 0.3 * y + 0.7 * level
    return level


def choose(weeks, last):
    """(method, mae, {week: (forecast, line)}) of one series, or None."""
    fit, test = ({d: y for d, y in weeks.items() if (d < CUT) == early} for early in (True, False))
    if not fit or not test:
        return None
    maes = {"smoothing": statistics.fmean(abs(y - smooth(fit)) for y in test.values())}
    if len(fit) > 1:
        maes["trend"] = statistics.fmean(abs(y - line(fit, d)) for d, y in test.items())
    if all(d - YEAR in fit for d in test):
        maes["seasonal"] = statistics.fmean(abs(y - fit[d - YEAR]) for d, y in test.items())
    method = min((round(maes[m], 6), i, m) for i, m in enumerate(["trend", "smoothing", "seasonal"]) if m in maes)[2]
    ahead = {}
    for h in range(1, 14):
        d = last + h * WEEK
        ahead[d] = ({"trend": line(weeks, d), "smoothing": smooth(weeks), "seasonal": weeks.get(d - YEAR)}[method], line(weeks, d))
    return method, maes[method], ahead


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_each_store_is_forecast_by_its_best_method(spark, folder):
    series = weekly(duck(folder), "store_id")
    last = max(max(w) for w in series.values())
    want = {s: found for (s,), w in series.items() if (found := choose(w, last))}
    got = jobs.store_forecast_selection(spark, folder).collect()
    assert len(got) == 13 * len(want)
    for r in got:
        method, mae, ahead = want[r["store_id"]]
        assert (r["method"], r["mae"]) == (method, pytest.approx(mae, rel=1e-9))
        assert r["forecast"] == pytest.approx(ahead[r["week_date"]][0], rel=1e-9)


def test_methods_tie_and_drop_out_as_stated(spark):
    weeks = [CUT + i * WEEK for i in range(-60, 5)]
    series = {
        1: {w: 100.0 for w in weeks},  # all methods are exact
        2: {weeks[0]: 5.0, weeks[-1]: 9.0},  # one fitting date: no trend, no year before
        3: {w: 1.0 for w in weeks if w < CUT},
        4: {w: 10.0 * i for i, w in enumerate(weeks)},
    }
    rows = selection.store_forecast_selection(made_up_totals(spark, series)).collect()
    assert {r["store_id"]: r["method"] for r in rows} == {1: "trend", 2: "smoothing", 4: "trend"}
    assert all(r["forecast"] == pytest.approx(0.7 * 5 + 0.3 * 9) for r in rows if r["store_id"] == 2)
    assert selection.store_forecast_selection(made_up_totals(spark, series).limit(0)).count() == 0


def test_departments_add_up_to_their_store(spark, folder):
    con = duck(folder)
    stores, depts = weekly(con, "store_id"), weekly(con, "store_id", "dept_id")
    last = max(max(w) for w in stores.values())
    parts = collections.defaultdict(dict)
    for (store, dept), weeks in depts.items():
        if found := choose(weeks, last):
            parts[store][dept] = found
    got = jobs.reconciled_dept_forecast(spark, folder).collect()
    assert len(got) == 13 * sum(map(len, parts.values()))
    sums = collections.defaultdict(float)
    whole = {store: choose(stores[store,], last) for store in parts}
    value = lambda pair: pair[0] if pair[0] is not None else pair[1]
    for r in got:
        store, week = r["store_id"], r["week_date"]
        weight = {d: max(mae, 0.01) ** 2 for d, (_, mae, _) in parts[store].items()}
        base = {d: value(ahead[week]) for d, (_, _, ahead) in parts[store].items()}
        own = max(whole[store][1], 0.01) ** 2
        share = (value(whole[store][2][week]) - sum(base.values())) / (own + sum(weight.values()))
        size = max(map(abs, base.values())) + abs(r["store_forecast"])
        assert r["base_forecast"] == pytest.approx(base[r["dept_id"]], abs=1e-7 * size)
        assert r["forecast"] == pytest.approx(base[r["dept_id"]] + weight[r["dept_id"]] * share, abs=1e-7 * size)
        sums[store, week, r["store_forecast"]] += r["forecast"]
    for (_, _, store_forecast), total in sums.items():
        assert total == pytest.approx(store_forecast, rel=1e-9)


def test_sales_without_a_department_are_a_department_of_their_own(spark):
    weeks = [CUT + i * WEEK for i in range(-4, 4)]
    cents = {(1, None): 500, (1, 7): 900, (None, 7): 300}
    rows = [(store, dept, w, False, 1, c + 10 * i) for (store, dept), c in cents.items() for i, w in enumerate(weeks)]
    totals = spark.createDataFrame(rows, "store_id long, dept_id long, week_date date, is_holiday boolean, rows long, cents long")
    got = selection.reconciled_dept_forecast(totals).collect()
    assert {(r["store_id"], r["dept_id"]) for r in got} == {(1, None), (1, 7)} and len(got) == 26
    for week in {r["week_date"] for r in got}:
        ahead = (week - weeks[0]).days // 7
        assert sum(r["forecast"] for r in got if r["week_date"] == week) == pytest.approx(14 + 0.2 * ahead)
    assert selection.reconciled_dept_forecast(totals.limit(0)).count() == 0


def indicator(con, name):
    rows = con.execute(
        f"SELECT store_id, week_date, avg(DISTINCT {name}) FROM store_week_features WHERE {name} IS NOT NULL AND NOT isnan({name}) GROUP BY ALL"
    ).fetchall()
    found = collections.defaultdict(list)
    for store, week, value in sorted(rows):
        found[store].append((week, value))
    return lambda store, week: next((v for w, v in reversed(found[store]) if w <= week), None)


def test_indicator_forecast_equals_a_plain_fit(spark, folder):
    con = duck(folder)
    series, known = weekly(con, "store_id"), [indicator(con, c) for c in ("fuel_price", "cpi", "unemployment")]
    last, want = max(max(w) for w in series.values()), {}
    for (store,), weeks in series.items():
        inputs = lambda d: [1.0, weeks.get(d - YEAR), *(k(store, d) for k in known)]
        rows = [(inputs(d), y) for d, y in weeks.items() if None not in inputs(d)]
        if len(rows) < 5:
            continue
        x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        scaled = (x[:, 1:] - x[:, 1:].mean(axis=0)) / np.where(x[:, 1:].std(axis=0) > 0, x[:, 1:].std(axis=0), 1)
        if np.linalg.matrix_rank(scaled, tol=1e-4) < 4:
            continue
        fit = np.linalg.lstsq(scaled, y - y.mean(), rcond=None)[0] / x[:, 1:].std(axis=0)
        for h in range(1, 14):
            ahead = inputs(last + h * WEEK)
            want[store, last + h * WEEK] = None if ahead[1] is None else y.mean() + (np.array(ahead[1:]) - x[:, 1:].mean(axis=0)) @ fit
    got = {(r["store_id"], r["week_date"]): r["forecast"] for r in jobs.indicator_store_forecast(spark, folder).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    assert all(got[k] == pytest.approx(want[k], rel=1e-6) for k in want)


def test_breaks_equal_a_search_over_all_splits(spark, folder):
    series = weekly(duck(folder), "store_id")
    index = {r["week_of_year"]: r["seasonal_index"] for r in jobs.seasonal_profile(spark, folder).collect()}
    want = {}
    for (store,), weeks in series.items():
        dates = [d for d in sorted(weeks) if index[d.isocalendar().week]]
        v = np.array([weeks[d] / index[d.isocalendar().week] for d in dates])
        if len(v) < 26 or not v.var():
            continue
        cost, at = min((v[:i].var() * i + v[i:].var() * (len(v) - i), i) for i in range(13, len(v) - 12))
        before, after = v[:at].mean(), v[at:].mean()
        want[store] = (dates[at], before, after, after / before - 1, 1 - cost / (v.var() * len(v)))
    got = {r[0]: r[1:] for r in jobs.store_demand_breaks(spark, folder).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    for store, (week, *figures) in want.items():
        assert got[store][0] == week and got[store][1:] == pytest.approx(figures, rel=1e-7, abs=1e-9)


def test_decomposed_parts_add_up(spark, folder):
    series = weekly(duck(folder), "store_id")
    rows = jobs.store_sales_decomposition(spark, folder).collect()
    long_enough = {s for (s,), w in series.items() if (max(w) - min(w)).days >= 728}
    assert {r["store_id"] for r in rows} == long_enough and len(rows) == sum(len(series[s,]) for s in long_enough)
    for r in rows:
        assert r["total"] == series[r["store_id"],][r["week_date"]]
        assert round(100 * r["total"]) == sum(round(100 * r[part]) for part in ("trend", "season", "remainder"))


def test_groups_are_as_tight_as_the_best_found_by_trying_all():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(9, 3))
    best = min(
        sum(np.square(rows[own == g] - rows[own == g].mean(axis=0)).sum() for g in range(3))
        for own in map(np.array, itertools.product(range(3), repeat=9))
        if len(set(own.tolist())) == 3
    )
    means = clustering.starting_means(rows, 3)
    assert np.square(rows[:, None] - means).sum(axis=2).min(axis=1).sum() == pytest.approx(best)

"""Lagged indicator queries against brute force on small hand-made tables.

The rows are made up for the test: they hold a store-week delivered twice
with different markdowns, NaN and NULL values, a week with no indicator row
before it, and a store with a single week.
"""

import datetime as dt
import math

import pytest

from tillroll.operators.forecast import indicator_lagged_correlation
from tillroll.operators.kpis import markdown_lagged_effect

W0 = dt.date(2023, 1, 6)
NAN = float("nan")


def week(i):
    return W0 + dt.timedelta(days=7 * i)


# (store_id, week, weekly_sales) rows of the cleaned table
SALES = [
    (1, week(1), 100.25), (1, week(1), 50.00), (1, week(2), 80.10),
    (1, week(3), -5.00), (1, week(5), 10.00),
    (2, week(1), 70.00), (2, week(2), 30.30), (2, week(3), 12.00),
    (3, week(4), 99.99),
]

# (store_id, week, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi, unemployment)
FEATURES = [
    (1, week(0), 3.1, 5.0, None, NAN, None, None, 200.0, 7.1),
    (1, week(0), 3.3, NAN, 2.0, None, None, None, 202.0, NAN),
    (1, week(1), 3.2, None, None, None, 1.0, None, 201.0, 7.0),
    (1, week(2), NAN, 4.0, None, None, None, None, 203.5, 6.9),
    (2, week(0), 2.9, NAN, None, None, None, 0.0, 180.0, 8.0),
    (2, week(1), 3.0, 1.5, None, None, None, None, None, 8.2),
    (2, week(2), 3.4, None, 3.0, None, None, None, 181.0, 8.1),
    (3, week(2), 3.0, 9.0, None, None, None, None, 150.0, 5.0),
]
MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
IND = ["fuel_price", "cpi", "unemployment"]
FEATURE_COLS = ["store_id", "week_date", "fuel_price", *MARKDOWNS, "cpi", "unemployment"]


def present(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def totals():
    out = {}
    for s, w, v in SALES:
        out[(s, w)] = out.get((s, w), 0) + round(v * 100)
    return out


def features_at(s, w):
    return [dict(zip(FEATURE_COLS, r)) for r in FEATURES if r[0] == s and r[1] == w]


@pytest.fixture()
def frames(spark):
    clean = spark.createDataFrame(SALES, "store_id long, week_date date, weekly_sales double")
    schema = "store_id long, week_date date, " + ", ".join(f"{c} double" for c in FEATURE_COLS[2:])
    return clean, spark.createDataFrame(FEATURES, schema)


def test_markdown_lagged_effect_matches_brute_force(frames):
    clean, features = frames
    want = {}
    for (s, w), c in totals().items():
        for k in range(1, 4):
            rows = features_at(s, w - dt.timedelta(days=7 * k))
            if not rows:
                continue
            for m in MARKDOWNS:
                key = (m, k, any(present(r[m]) for r in rows))
                n, tot = want.get(key, (0, 0))
                want[key] = (n + 1, tot + c)
    got = {
        (r["markdown"], r["lag_weeks"], r["markdown_present"]): (r["store_weeks"], r["mean_sales"])
        for r in markdown_lagged_effect(clean, features, max_lag=3).collect()
    }
    assert set(got) == set(want)
    for key, (n, tot) in want.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(tot / n / 100, rel=1e-12)


@pytest.mark.parametrize("query", [markdown_lagged_effect, indicator_lagged_correlation])
def test_no_table_of_lags_is_sent_whole_to_every_task(frames, query):
    plan = query(*frames)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Broadcast" not in plan


def _pearson(xs, ys):
    n = len(xs)
    if n < 2:
        return None, None
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / n
    vx = sum((x - mx) ** 2 for x in xs) / n
    vy = sum((y - my) ** 2 for y in ys) / n
    corr = cov / math.sqrt(vx * vy) if vx > 0 and vy > 0 else None
    slope = cov / vx if vx != 0 else None
    return corr, slope


def test_indicator_lagged_correlation_matches_brute_force(frames):
    clean, features = frames
    got = {
        (r["indicator"], r["lag_weeks"]): r
        for r in indicator_lagged_correlation(clean, features, max_lag=3).collect()
    }
    assert len(got) == 3 * len(IND)
    for c in IND:
        for k in range(1, 4):
            xs, ys = [], []
            for (s, w), cents in totals().items():
                vals = [r[c] for r in features_at(s, w - dt.timedelta(days=7 * k)) if present(r[c])]
                if vals:
                    xs.append(sum(vals) / len(vals))
                    ys.append(cents / 100)
            r = got[(c, k)]
            assert r["pairs"] == len(xs)
            corr, slope = _pearson(xs, ys)
            for name, want in (("correlation", corr), ("slope", slope)):
                if want is None:
                    assert r[name] is None
                else:
                    assert r[name] == pytest.approx(want, rel=1e-9, abs=1e-9)


"""Known answers on the small fixture, row order included where it is promised."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import frames
from tillroll.operators import dispersion, kpis, load, profiling


@pytest.fixture(scope="module")
def tables(spark):
    f, s, x = frames(spark)
    return load.build_wide(f, s, x), load.build_clean(f, s, x)


def col(df, c):
    return [r[c] for r in df.collect()]


def approx(xs, ys, tol=1e-6):
    assert len(xs) == len(ys)
    for a, b in zip(xs, ys):
        assert (a is None and b is None) or a == pytest.approx(b, abs=tol)


def test_wide_table(tables):
    w, c = tables
    assert w.count() == 10
    assert w.where(F.col("store_type").isNull()).count() == 1
    assert w.where(F.col("cpi").isNotNull()).count() == 2
    assert w.where(F.col("markdown1").isNotNull()).count() == 0
    assert c.count() == 9


def test_duplicates(tables):
    w, c = tables
    assert profiling.duplicate_row_count(w, c).first()["duplicate_rows"] == 1


def test_totals_and_means(tables):
    w, c = tables
    approx(col(kpis.total_by_date(c), "total"), [150, 190, 0, 2400, 360])
    approx(col(kpis.mean_by_date(c).orderBy("week_date"), "mean_sales"), [75, 95, 0, 1200, 180])
    approx(col(kpis.mean_by_date_rounded(w), "mean_sales"), [75, 130, 0, 1200, 180])
    approx(col(kpis.total_by_store(c).orderBy("store_id"), "total"), [1000, 2040, 60])


def test_figures_from_totals_equal_those_from_rows(spark, tables):
    # Made-up repeated listings and indicators multiply rows of the wide table.
    f, s, x = frames(spark)
    s, x = s.union(s).union(s.withColumn("store_size", F.lit(7).cast("long"))), x.union(x)
    for rows, totals in [(load.build_wide(f, s, x), load.wide_totals(f, s, x)), (load.build_clean(f, s, x), load.clean_totals(f, s, x))]:
        for figures in (kpis.overall_kpis, kpis.total_by_store, kpis.mean_by_date, kpis.holiday_lift_by_store, kpis.calendar_rollup):
            assert sorted(map(str, figures(totals).collect())) == sorted(map(str, figures(rows).collect()))
    none = load.wide_totals(*frames(spark, fact=[]))
    assert kpis.overall_kpis(none).first()["mean_sales"] is None and kpis.total_by_store(none).count() == 0


def test_holiday_mean_labels_follow_flag(tables):
    _, c = tables
    rows = kpis.holiday_mean(c).collect()
    assert [(r["label"], r["mean_sales"]) for r in rows] == [("Non-Holiday", 387.5), ("Holiday", 0.0)]


def test_cv(tables):
    w, c = tables
    approx(col(dispersion.store_cv(c).orderBy("store_id"), "cv"), [0.790569, 1.681687, None])
    h = {r["label"]: r["cv"] for r in dispersion.holiday_cv(c).collect()}
    assert h["Holiday"] is None and h["Non-Holiday"] == pytest.approx(1.718726, abs=1e-6)
    pop = {r["store_id"]: r["cv"] for r in dispersion.store_cv_population(w).collect()}
    assert pop == {1: 0.65, 2: 1.37, 3: 0.0}


def test_box_stats_and_outliers(tables):
    _, c = tables
    b = {r["label"]: r for r in dispersion.holiday_box_stats(c).collect()}["Non-Holiday"]
    approx([b["q1"], b["median"], b["q3"]], [57.5, 150, 325])
    assert (b["low_whisker"], b["high_whisker"], b["outliers"]) == (-10.0, 400.0, 1)
    out = dispersion.holiday_outliers(c).collect()
    assert [r["weekly_sales"] for r in out] == [2000.0]


def test_empty_input(spark):
    f, s, x = frames(spark, fact=[])
    w = load.build_wide(f, s, x)
    assert kpis.overall_kpis(w).first()["mean_sales"] is None
    assert kpis.top_stores_by_total(w).count() == 0
    assert profiling.loaded_row_count(w).first()["row_count"] == 0

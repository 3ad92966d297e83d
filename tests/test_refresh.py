"""The weekly refresh leaves other weeks' files alone and ends where a full load would."""

import datetime as dt
import os

from tests.fixtures import FACT, FEATURES, feature_row, frames
from tillroll.operators import load
from tillroll.plans.refresh import read_weeks, refresh_wide_table, write_weeks
from tillroll.sources.tables import read_table

D = dt.date


def files(path):
    return {f"{folder}/{name}" for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_refresh_rewrites_touched_weeks_only(spark, scratch):
    # Made-up delivery: a restated row, a new week, a week without sales values, and indicators for an old week.
    new_rows = [(1, 1, D(2020, 1, 10), 250.0, False), (2, 1, D(2020, 2, 14), 5.0, None), (2, 1, D(2020, 2, 21), None, False)]
    new_indicators = [feature_row(2, D(2020, 1, 24), 1.5, 131.0, False)]
    feed, stores, features = frames(spark, FACT + new_rows, features=FEATURES + new_indicators)
    new_feed, _, new_features = frames(spark, new_rows, features=new_indicators)
    path, report = f"{scratch}/wide", f"{scratch}/report"
    write_weeks(load.build_wide(*frames(spark)), path)
    before = files(path)

    want = load.build_wide(feed, stores, features)
    touched = {D(2020, 1, 10), D(2020, 1, 24), D(2020, 2, 14), D(2020, 2, 21)}
    for _ in range(2):
        got = refresh_wide_table(feed, stores, features, new_feed, new_features, path, report)
        rows = got.drop("refreshed")
        assert rows.schema == want.schema
        assert rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0
        assert all(r["refreshed"] == (r["week_date"] in touched) for r in got.collect())
    kept = {f for f in before if not any(str(day) in f for day in touched)}
    assert len(kept) == 3 and kept <= files(path) and not (before - kept) & files(path)
    counts = {r["week_date"]: r["rows"] for r in read_table(spark, report).collect()}
    assert counts == {D(2020, 1, 10): 4, D(2020, 1, 24): 2, D(2020, 2, 14): 1, D(2020, 2, 21): 0}


def test_refresh_without_a_delivery_changes_nothing(spark, scratch):
    feed, stores, features = frames(spark)
    path = f"{scratch}/wide"
    write_weeks(load.build_wide(feed, stores, features), path)
    before = files(path)
    got = refresh_wide_table(feed, stores, features, feed.limit(0), features.limit(0), path)
    assert got.where("NOT refreshed").count() == read_weeks(spark, path).count() == 10 and files(path) == before

"""Small hand-made inputs with the awkward cases the jobs must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tillroll.sources.schemas import FEATURE_SCHEMA, FEED_SCHEMA, STORE_SCHEMA

D = dt.date
T0 = dt.datetime(2020, 3, 1, 12, 0, 0)

# store, dept, week, sales, holiday: a copy, a missing value, a negative value,
# a zero holiday week, a calendar gap and a one-row store missing from the list
FACT = [
    (1, 1, D(2020, 1, 3), 100.0, False),
    (1, 1, D(2020, 1, 10), 200.0, False),
    (1, 1, D(2020, 1, 10), 200.0, False),
    (1, 1, D(2020, 1, 17), 0.0, True),
    (1, 1, D(2020, 1, 24), 400.0, False),
    (1, 1, D(2020, 2, 7), 300.0, False),
    (2, 1, D(2020, 1, 3), 50.0, False),
    (2, 1, D(2020, 1, 10), -10.0, False),
    (2, 1, D(2020, 1, 17), None, True),
    (2, 1, D(2020, 1, 24), 2000.0, False),
    (3, 1, D(2020, 2, 7), 60.0, False),
]

STORES = [(1, "A", 150000), (2, "B", 40000)]


def feature_row(store, week, markdown1, cpi, holiday):
    return (store, week, None, markdown1, None, None, None, None, cpi, None, holiday)


# the second row's flag disagrees with the feed, so it attaches nothing
FEATURES = [
    feature_row(1, D(2020, 1, 3), None, 210.5, False),
    feature_row(1, D(2020, 1, 17), 12.5, 210.7, False),
    feature_row(2, D(2020, 1, 3), None, 130.0, False),
]


def frames(spark, fact=FACT, stores=STORES, features=FEATURES):
    feed = spark.createDataFrame([(*r, T0) for r in fact], FEED_SCHEMA)
    return (
        feed,
        spark.createDataFrame(stores, STORE_SCHEMA),
        spark.createDataFrame(features, FEATURE_SCHEMA),
    )

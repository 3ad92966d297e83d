"""Current-table merges: order, batching and replay must not change the result."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import history
from tillroll.sources.current_table import merge_batch, read_current
from tillroll.sources.schemas import FEED_SCHEMA

D = dt.date(2021, 5, 7)


def t(h):
    return dt.datetime(2021, 5, 8, h)


# made-up deliveries: restatements, a loaded_at tie, a withdrawal by NULL and
# by NaN, an older version arriving after a withdrawal, and exact copies
ROWS = [
    (1, 1, D, 10.0, False, t(1)),
    (1, 1, D, 12.0, False, t(2)),
    (1, 1, D, 12.0, False, t(2)),
    (1, 2, D, 5.0, False, t(3)),
    (1, 2, D, 7.0, False, t(3)),
    (1, 2, D, None, False, t(3)),
    (1, 3, D, 8.0, True, t(1)),
    (1, 3, D, None, True, t(5)),
    (1, 3, D, 9.0, True, t(4)),
    (1, 4, D, float("nan"), False, t(6)),
    (1, 4, D, 3.0, False, t(2)),
    (2, 1, D, -4.5, None, t(1)),
]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_version_rules(spark):
    got = {(r["store_id"], r["dept_id"]): r["weekly_sales"] for r in history.upsert_weekly_sales(spark.createDataFrame(ROWS, FEED_SCHEMA)).collect()}
    assert got == {(1, 1): 12.0, (1, 2): 7.0, (2, 1): -4.5}


def test_merge_order_batching_and_replay(spark, scratch):
    expected = rows_of(history.upsert_weekly_sales(spark.createDataFrame(ROWS, FEED_SCHEMA)))
    for order in (ROWS, ROWS[::-1], ROWS[1::2] + ROWS[0::2]):
        path = f"{scratch}/t{abs(hash(tuple(map(str, order)))) % 10**8}"
        batches = [order[i : i + 3] for i in range(0, len(order), 3)]
        for b in batches:
            merge_batch(spark, path, spark.createDataFrame(b, FEED_SCHEMA))
        assert rows_of(read_current(spark, path)) == expected
        merge_batch(spark, path, spark.createDataFrame(batches[0], FEED_SCHEMA))
        assert rows_of(read_current(spark, path)) == expected


def test_as_of(spark):
    feed = spark.createDataFrame(ROWS, FEED_SCHEMA)
    assert history.sales_as_of(feed, "2000-01-01 00:00:00").count() == 0
    assert rows_of(history.sales_as_of(feed, "2100-01-01 00:00:00")) == rows_of(history.upsert_weekly_sales(feed))
    early = {(r["store_id"], r["dept_id"]): r["weekly_sales"] for r in history.sales_as_of(feed, t(1)).collect()}
    assert early == {(1, 1): 10.0, (1, 3): 8.0, (2, 1): -4.5}


def test_restated_keys(spark):
    feed = spark.createDataFrame(ROWS, FEED_SCHEMA)
    got = {r["dept_id"]: r["versions"] for r in history.restated_keys(feed).where(F.col("store_id") == 1).collect()}
    assert got == {1: 2, 2: 3, 3: 3, 4: 2}


def test_restatement_impact(spark):
    feed = spark.createDataFrame(ROWS, FEED_SCHEMA)
    r = history.restatement_impact_by_week(feed).first()
    # first versions: 10, 7 (tie -> greater), 8, 3, -4.5; latest: 12, 7, 0, 0, -4.5
    assert r["first_total"] == 23.5 and r["latest_total"] == 14.5
    assert r["restated_keys"] == 3 and r["change"] == -9.0


def test_separate_runs_merge_into_one_table(spark, scratch):
    """Each call stands for a run of its own: nothing that an earlier one staged may replace its rows."""
    path = f"{scratch}/current"
    for part in (ROWS[:5], ROWS[5:]):
        merge_batch(spark, path, spark.createDataFrame(part, FEED_SCHEMA))
    assert rows_of(read_current(spark, path)) == rows_of(history.upsert_weekly_sales(spark.createDataFrame(ROWS, FEED_SCHEMA)))


def test_merge_lost_before_the_swap_joins_the_next(spark, scratch):
    path = f"{scratch}/current"
    merge_batch(spark, path, spark.createDataFrame(ROWS[:4], FEED_SCHEMA))
    # made up for the test: a merge that was staged when its job was lost
    spark.createDataFrame(ROWS[4:8], FEED_SCHEMA).write.parquet(f"{path}_staging/lost")
    for part in (ROWS[8:], ROWS[:1]):
        merge_batch(spark, path, spark.createDataFrame(part, FEED_SCHEMA))
        assert rows_of(read_current(spark, path)) == rows_of(history.upsert_weekly_sales(spark.createDataFrame(ROWS, FEED_SCHEMA)))


def test_as_of_text_is_utc_in_any_session_zone(spark):
    feed = spark.createDataFrame(ROWS, FEED_SCHEMA).withColumn("loaded_at", F.timestamp_seconds(F.lit(1_688_169_600)))  # 2023-07-01 00:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert history.sales_as_of(feed, "2023-07-01 00:00:00").count() > 0
            assert history.sales_as_of(feed, "2023-06-30 23:59:59").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

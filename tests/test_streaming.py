"""Streaming jobs: results after the whole feed equal the batch results,
whatever the batching, and a restart from the checkpoint loses or repeats nothing.
"""

import datetime as dt

from tests.fixtures import STORES, FEATURES
from tillroll.operators import history, load
from tillroll.sources.current_table import read_current
from tillroll.sources.schemas import FEATURE_SCHEMA, FEED_SCHEMA, STORE_SCHEMA
from tillroll.streaming import alerts, feed_stream


def t(d, h):
    return dt.datetime(2020, 1, d, h)


# made-up arrivals in loaded_at order, with a late restatement, a copy, a
# withdrawal and a NULL holiday flag
ARRIVALS = [
    [(1, 1, dt.date(2020, 1, 3), 100.0, False, t(4, 1)), (2, 1, dt.date(2020, 1, 3), 50.0, False, t(4, 2))],
    [(1, 1, dt.date(2020, 1, 10), 200.0, False, t(11, 1)), (1, 1, dt.date(2020, 1, 10), 200.0, False, t(11, 1))],
    [(1, 1, dt.date(2020, 1, 3), 120.0, False, t(12, 1)), (2, 1, dt.date(2020, 1, 10), None, None, t(12, 2))],
    [(3, 1, dt.date(2020, 1, 17), 60.0, True, t(18, 1)), (2, 1, dt.date(2020, 1, 3), None, False, t(19, 1))],
]


def write_arrivals(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/dept_weekly-{i:04d}.parquet"
        )


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_stream_with_restart(spark, scratch):
    src, table, ckpt = f"{scratch}/src", f"{scratch}/current", f"{scratch}/ckpt"
    write_arrivals(spark, src, ARRIVALS[:2])
    feed_stream.stream_upsert(spark, f"{src}/dept_weekly*.parquet", table, ckpt, max_files_per_trigger=1)
    # stop, more files arrive, restart from the checkpoint
    write_arrivals(spark, src, ARRIVALS[2:], first=2)
    feed_stream.stream_upsert(spark, f"{src}/dept_weekly*.parquet", table, ckpt, max_files_per_trigger=1)
    every = spark.createDataFrame([r for b in ARRIVALS for r in b], FEED_SCHEMA)
    assert sorted_rows(read_current(spark, table)) == sorted_rows(history.upsert_weekly_sales(every))


def test_wide_load_stream_with_restart(spark, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/wide", f"{scratch}/ckpt"
    stores = spark.createDataFrame(STORES, STORE_SCHEMA)
    features = spark.createDataFrame(FEATURES, FEATURE_SCHEMA)
    write_arrivals(spark, src, ARRIVALS[:3])
    feed_stream.stream_wide_load(spark, f"{src}/dept_weekly*.parquet", stores, features, sink, ckpt, 2)
    write_arrivals(spark, src, ARRIVALS[3:], first=3)
    feed_stream.stream_wide_load(spark, f"{src}/dept_weekly*.parquet", stores, features, sink, ckpt, 2)
    every = spark.createDataFrame([r for b in ARRIVALS for r in b], FEED_SCHEMA)
    assert sorted_rows(spark.read.parquet(sink)) == sorted_rows(load.build_wide(every, stores, features))


def test_weekly_totals_stream_with_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/totals", f"{scratch}/ckpt"
    write_arrivals(spark, src, ARRIVALS[:1])
    feed_stream.stream_weekly_totals(spark, f"{src}/dept_weekly*.parquet", out, ckpt, 1)
    write_arrivals(spark, src, ARRIVALS[1:], first=1)
    feed_stream.stream_weekly_totals(spark, f"{src}/dept_weekly*.parquet", out, ckpt, 1)
    got = {r["week_date"].day: (r["rows"], r["total"]) for r in spark.read.parquet(out).collect()}
    assert got == {3: (3, 270.0), 10: (2, 400.0), 17: (1, 60.0)}


def test_alerts_stream_with_restart(spark, scratch):
    # made-up series: steady sales, one jump delivered twice and restated at the same moment, one late week
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    row = lambda n, sales: (1, 1, day(7 * n).date(), sales, False, day(7 * n + 2))
    rows = [row(n, 100.0 + n % 3) for n in range(20)] + [row(20, 500.0), row(20, 500.0), row(20, 101.0), row(21, None)]
    rows += [(1, 1, day(3).date(), -50.0, False, day(160))] + [(2, 1, day(7 * n).date(), 5.0 + (n == 15), False, day(7 * n)) for n in range(16)]
    found = []
    for name, size in (("whole", len(rows)), ("split", 7)):
        src, sink, ckpt = (f"{scratch}/{name}-{part}" for part in ("src", "alerts", "ckpt"))
        batches = [rows[i : i + size] for i in range(0, len(rows), size)]
        for first in (0, 3):
            if batches[first:]:
                write_arrivals(spark, src, batches[first : first + 3 if not first else None], first)
                alerts.stream_sales_alerts(spark, f"{src}/dept_weekly*.parquet", sink, ckpt, max_files_per_trigger=1)
        found.append(sorted_rows(spark.read.parquet(sink)))
    assert found[0] == found[1]
    # The odd value of store 2 follows equal values, which give no scale to judge it by.
    assert [(r[0], r[3], r[5]) for r in found[0]] == [(1, 500.0, 20)]
    assert abs(found[0][0][6] - 100.95) < 1e-9

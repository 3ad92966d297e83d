"""Alerts on unusual sales while the feed streams in.

Spark keeps a few running figures for each store-department series in its
keyed, checkpointed state: how many rows were counted and the exact sums of
their cents and squared cents.  A row is judged against the rows delivered
before it, so an alert is final when it is written, and the file sink's log
keeps each one exactly once across restarts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.functions.exprs import cents, is_present
from tillroll.streaming.feed_stream import feed_stream

ALERTS = (
    "store_id long, dept_id long, week_date date, weekly_sales double, loaded_at timestamp, "
    "earlier_rows long, usual_mean double, usual_std double, z double"
)
#: Rows counted, their cents and squared cents, and what arrived at the latest moment and is not counted yet.
STATE = "rows long, total decimal(38,0), squares decimal(38,0), latest long, waiting array<struct<week:date,cents:long>>"


def sales_alerts_plan(stream: DataFrame, min_rows: int = 13, threshold: float = 3.0) -> DataFrame:
    """Feed rows more than ``threshold`` standard deviations from their series' earlier deliveries.

    Rows of one series must arrive in loaded_at order from batch to batch; those
    of one moment are judged alike and count for later ones only.  Exact copies
    count once.  At least ``min_rows`` earlier rows that are not all equal are
    needed for an alert.
    """

    def judge(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows, total, squares, latest, waiting = state.get if state.exists else (0, 0, 0, -1, [])
        total, squares, waiting = int(total), int(squares), {(w[0], w[1]) for w in waiting}
        alerts = []
        for row in pd.concat(parts).sort_values("moment").itertuples(index=False):
            if row.moment != latest:
                rows += len(waiting)
                total += sum(c for _, c in waiting)
                squares += sum(c * c for _, c in waiting)
                latest, waiting = row.moment, set()
            if (row.week_date, row.cents) in waiting:
                continue
            waiting.add((row.week_date, row.cents))
            spread = rows * squares - total * total
            if rows < max(min_rows, 2) or not spread:
                continue
            mean, std = total / rows / 100, math.sqrt(spread / (rows * (rows - 1))) / 100
            z = (rows * row.cents - total) / (100 * rows) / std
            if abs(z) > threshold:
                alerts.append((*key, row.week_date, row.weekly_sales, row.loaded_at, rows, mean, std, z))
        state.update((rows, Decimal(total), Decimal(squares), int(latest), sorted(waiting)))
        if alerts:
            yield pd.DataFrame(alerts, columns=[c.split()[0] for c in ALERTS.split(", ")])

    present = stream.where(is_present("weekly_sales")).withColumns(
        {"cents": cents("weekly_sales"), "moment": F.unix_micros("loaded_at")}
    )
    return present.groupBy("store_id", "dept_id").applyInPandasWithState(
        judge, ALERTS, STATE, "append", GroupStateTimeout.NoTimeout
    )


def stream_sales_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    min_rows: int = 13,
    threshold: float = 3.0,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the alerts of all feed files that are new since ``checkpoint`` to the table at ``sink``."""
    alerts = sales_alerts_plan(feed_stream(spark, source, max_files_per_trigger), min_rows, threshold)
    writer = alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()


# Reference SQL (DuckDB): the alerts once the whole feed has streamed.
STREAM_SALES_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT store_id, dept_id, week_date, weekly_sales, loaded_at FROM dept_weekly
           WHERE weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)),
j AS (SELECT *, count(*) OVER w AS earlier_rows, avg(weekly_sales) OVER w AS usual_mean, stddev_samp(weekly_sales) OVER w AS usual_std
      FROM r WINDOW w AS (PARTITION BY store_id, dept_id ORDER BY epoch_us(loaded_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, (weekly_sales - usual_mean) / usual_std AS z FROM j
WHERE earlier_rows >= 13 AND usual_std > 1e-6 AND abs(weekly_sales - usual_mean) / usual_std > 3
"""

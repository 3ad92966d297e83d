"""Streaming jobs run over a data folder until the feed available now is consumed.

The feed's arrival files in the data folder are the stream's source; results and
checkpoints go under a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.current_table import read_current
from tillroll.sources.tables import feed_arrivals, read_inputs, read_table
from tillroll.streaming import alerts, feed_stream
from tillroll.workspace import run_dir


def stream_weekly_sales_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the wide table and return the table written."""
    out = out_dir or run_dir(spark, "stream_wide_load")
    _, stores, features = read_inputs(spark, data_dir)
    feed_stream.stream_wide_load(
        spark, feed_arrivals(data_dir), stores, features, f"{out}/table", f"{out}/checkpoint"
    )
    return read_table(spark, f"{out}/table")


def stream_weekly_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into running weekly totals and return the result table."""
    out = out_dir or run_dir(spark, "stream_weekly_totals")
    feed_stream.stream_weekly_totals(
        spark, feed_arrivals(data_dir), f"{out}/table", f"{out}/checkpoint"
    )
    return read_table(spark, f"{out}/table")


def stream_upsert_weekly_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the current table and return its current rows."""
    out = out_dir or run_dir(spark, "stream_upsert")
    feed_stream.stream_upsert(
        spark, feed_arrivals(data_dir), f"{out}/current", f"{out}/checkpoint"
    )
    return read_current(spark, f"{out}/current")


def stream_sales_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_rows: int = 13, threshold: float = 3.0
) -> DataFrame:
    """Stream the feed past its series' running statistics and return all alerts so far.

    With the ``out_dir`` of an earlier run, only new feed files are read and
    their alerts are added.
    """
    out = out_dir or run_dir(spark, "stream_sales_alerts")
    alerts.stream_sales_alerts(spark, feed_arrivals(data_dir), f"{out}/table", f"{out}/checkpoint", min_rows, threshold)
    return spark.read.schema(alerts.ALERTS).parquet(f"{out}/table")

"""Streaming jobs: the feed read as a stream of Parquet files in arrival order.

Each job keeps its progress in a checkpoint folder.  After a stop, starting
the same job with the same checkpoint resumes where it left off: the file
source remembers which files it has read, the file sink and the merge are
exactly-once, and the running totals live in Spark's checkpointed state store.
No watermark is set: late rows are merged whenever they arrive and no week is
ever closed.  The state this costs is one row per week (running totals) or
nothing (the load and the merge keep their state in the stored table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exprs import cents, money_from_cents
from tillroll.operators import load
from tillroll.sources.current_table import merge_batch, read_current
from tillroll.sources.schemas import FEED_SCHEMA
from tillroll.sources.tables import write_table


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files under ``source`` (oldest files first)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_wide_load(
    spark: SparkSession,
    source: str,
    stores: DataFrame,
    features: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append enriched feed rows to the Parquet table at ``sink`` as they arrive.

    Rows are joined to the static store list and indicators exactly as the
    batch load does (left joins, NULL flag matching NULL, repeated right keys
    multiplying rows) and rows without sales are dropped.  The file sink's
    commit log makes every row appear once, also after a restart.
    """
    wide = load.build_wide(feed_stream(spark, source, max_files_per_trigger), stores, features)
    writer = (
        wide.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def weekly_totals_plan(stream: DataFrame) -> DataFrame:
    """Running rows, exact total and last arrival per week over a feed stream."""
    return (
        load.drop_missing_sales(stream)
        .groupBy("week_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(cents("weekly_sales")).alias("_c"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def stream_weekly_totals(
    spark: SparkSession,
    source: str,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the per-week totals table at ``result_path`` up to date.

    Each micro-batch rewrites the (week-sized) result from the state store, so
    replaying a batch after a failure writes the same table again.
    """
    agg = weekly_totals_plan(feed_stream(spark, source, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(
            batch.select(
                "week_date", "rows", money_from_cents(F.col("_c")).alias("total"), "last_loaded_at"
            ),
            result_path,
        )

    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _run(writer, available_now)


def stream_upsert(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Merge each micro-batch of the feed into the current table at ``table_path``."""
    stream = feed_stream(spark, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, table_path, batch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def read_stream_current(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path)


# Reference SQL (DuckDB): the stored results once the whole feed has streamed.
STREAM_WEEKLY_TOTALS_SQL = """
SELECT week_date, count(*) AS rows,
       CAST(sum(CAST(round(weekly_sales * 100) AS BIGINT)) AS DOUBLE) / 100 AS total,
       max(loaded_at) AS last_loaded_at
FROM dept_weekly WHERE weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)
GROUP BY week_date
"""

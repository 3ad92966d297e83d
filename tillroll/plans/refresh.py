"""Bringing the stored wide table up to date after new deliveries.

The stored table is partitioned by week.  A delivery of feed rows or indicators
changes only the weeks it holds rows for, so only those partitions are built
again and swapped in; the files of all other weeks stay as they are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import load
from tillroll.sources.schemas import WIDE_COLUMNS, WIDE_SCHEMA
from tillroll.sources.tables import read_table, write_table
from tillroll.workspace import run_dir

log = logging.getLogger(__name__)


def read_weeks(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a wide table stored by week."""
    return spark.read.schema(WIDE_SCHEMA).parquet(table_path).select(*WIDE_COLUMNS)


def write_weeks(wide: DataFrame, table_path: str) -> None:
    """Store ``wide`` by week; weeks without a row in it keep what is stored.

    Adaptive execution splits large weeks over several tasks and packs small ones.
    """
    (
        wide.hint("rebalance", "week_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_date")
        .parquet(table_path)
    )


def refresh_wide_table(
    feed: DataFrame,
    stores: DataFrame,
    features: DataFrame,
    new_feed: DataFrame,
    new_features: DataFrame,
    table_path: str,
    report_path: str | None = None,
) -> DataFrame:
    """Rewrite the weeks that a delivery touches; return all rows with ``refreshed``.

    ``feed`` and ``features`` hold every row so far, the delivered ones
    (``new_feed``, ``new_features``) included.  Both only gain rows; after a
    change of the store list the table needs a full load.  A touched week is
    built from the inputs alone, never from what is stored, so a refresh that
    was cut off is mended by running it again, and repeating one changes nothing.
    The weeks and their row counts are stored at ``report_path``.
    """
    spark = feed.sparkSession
    touched = new_feed.select("week_date").union(new_features.select("week_date")).distinct()
    weeks_path = run_dir(spark, "touched-weeks")
    write_table(touched, weeks_path)
    weeks = read_table(spark, weeks_path)
    of_weeks = lambda rows: rows.join(weeks, "week_date", "left_semi")
    write_weeks(load.build_wide(of_weeks(feed), stores, of_weeks(features)), table_path)

    table = read_weeks(spark, table_path)
    counts = of_weeks(table).groupBy("week_date").agg(F.count("*").alias("rows"))
    report = report_path or run_dir(spark, "refreshed-weeks")
    write_table(weeks.join(counts, "week_date", "left").fillna(0, ["rows"]), report)
    total = read_table(spark, report).agg(F.count("*").alias("weeks"), F.sum("rows").alias("rows")).first()
    log.info("rewrote %d weeks with %d rows; counts by week at %s", total["weeks"], total["rows"] or 0, report)

    marks = weeks.select("week_date", F.lit(True).alias("refreshed"))
    return table.join(marks, "week_date", "left").select(*WIDE_COLUMNS, F.coalesce("refreshed", F.lit(False)).alias("refreshed"))

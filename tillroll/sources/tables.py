"""Reading the inputs under their declared schemas, and storing tables.

Inputs are Parquet.  A file whose columns are missing or carry other types
fails the read instead of producing NULL columns, which is what a plain
``spark.read.schema(...)`` would silently do for a missing column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.exprs import is_present
from tillroll.sources.schemas import FEATURE_SCHEMA, FEED_SCHEMA, STORE_SCHEMA


class SchemaMismatch(ValueError):
    """An input's columns do not match its declared schema."""


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Check ``df`` against ``schema`` and select the declared columns in order.

    Names are compared case-insensitively, as Spark SQL does; types must be
    equal.  Extra columns are dropped.  Nullability is not checked.
    """
    actual = {f.name.lower(): f for f in df.schema}
    problems = []
    for field in schema:
        got = actual.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select([F.col(actual[f.name.lower()].name).alias(f.name) for f in schema])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The weekly sales feed, values as delivered (NaN sales stay NaN)."""
    return conform(spark.read.parquet(path), FEED_SCHEMA, path)


def read_stores(spark: SparkSession, path: str) -> DataFrame:
    """The store list, untrimmed and with repeated listings."""
    return conform(spark.read.parquet(path), STORE_SCHEMA, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Weekly economic indicators per store."""
    return conform(spark.read.parquet(path), FEATURE_SCHEMA, path)


def typed_feed(feed: DataFrame) -> DataFrame:
    """The feed with NaN sales turned into NULL; every other value unchanged."""
    return feed.withColumn(
        "weekly_sales", F.when(is_present("weekly_sales"), F.col("weekly_sales"))
    )


def input_paths(data_dir: str) -> dict[str, str]:
    """Parquet paths of the three inputs inside a data folder."""
    base = data_dir.rstrip("/")
    return {
        "dept_weekly": f"{base}/dept_weekly.parquet",
        "store_master": f"{base}/store_master.parquet",
        "store_week_features": f"{base}/store_week_features.parquet",
    }


def feed_arrivals(data_dir: str) -> str:
    """Glob of the feed's arrival files in a data folder, for streaming reads.

    Matches ``dept_weekly.parquet`` and later drops such as
    ``dept_weekly-0001.parquet`` (files or folders).
    """
    return f"{data_dir.rstrip('/')}/dept_weekly*.parquet"


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(feed, stores, features) read from a data folder."""
    p = input_paths(data_dir)
    return (
        read_feed(spark, p["dept_weekly"]),
        read_stores(spark, p["store_master"]),
        read_features(spark, p["store_week_features"]),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet at ``path``, replacing any earlier version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table stored by :func:`write_table`."""
    return spark.read.parquet(path)

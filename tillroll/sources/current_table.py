"""A stored table holding the current version of each feed key.

The table is Parquet partitioned by week_date.  It keeps, per key
(store_id, dept_id, week_date), the latest version delivered so far,
including versions without a sales value: such a "withdrawn" row must stay so
that an older version arriving later cannot bring the key back.  Readers see
only rows with a sales value (:func:`read_current`).

Merging a batch rewrites only the weeks the batch touches: the batch's weeks
select the matching partitions of the stored table (Spark prunes the others
at run time), the union of old and new versions is reduced to one version per
key, staged, and then swapped in with dynamic partition overwrite.  Because
the choice of version is a maximum, merging is order-free and idempotent:
re-applying a batch, or replaying one after a failure, leaves the same table.
A merge that was staged but not swapped in, because the job was lost between
the two, is part of the next merge, so the rows of the weeks it was replacing
are never lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.history import current_rows, latest_versions
from tillroll.sources.schemas import FEED_COLUMNS, FEED_SCHEMA


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows, or None where nothing has been stored yet; other faults are raised."""
    files, at = _file_system(spark, path)
    return spark.read.schema(FEED_SCHEMA).parquet(path) if files.exists(at) else None


def read_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """Every stored version row, withdrawn keys included."""
    df = _read_or_none(spark, table_path)
    if df is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return df.select(*FEED_COLUMNS)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table: one row per key whose latest version has sales."""
    return current_rows(read_versions(spark, table_path))


def _left_over(spark: SparkSession, staging: str) -> list[str]:
    """Merges that were staged completely (Spark marks them so) but not swapped in."""
    files, at = _file_system(spark, staging)
    if not files.exists(at):
        return []
    made = [str(f.getPath()) for f in files.listStatus(at)]
    has = lambda path, name: files.exists(_file_system(spark, f"{path}/{name}")[1])
    return [p for p in made if has(p, "_SUCCESS") and not has(p, "_APPLIED")]


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge feed rows into the stored table at ``table_path``; one merge at a time.

    Old and new versions are reduced to one per key, staged, and swapped in.
    """
    staging = f"{table_path}_staging"
    left_over = _left_over(spark, staging)
    incoming = batch.select(*FEED_COLUMNS)
    for path in left_over:
        incoming = incoming.unionByName(spark.read.schema(FEED_SCHEMA).parquet(path))
    weeks = incoming.select("week_date").distinct()
    old = read_versions(spark, table_path).join(weeks, "week_date", "left_semi")
    own = f"{staging}/{uuid.uuid4().hex}"
    latest_versions(old.unionByName(incoming)).write.parquet(own)
    (
        spark.read.schema(FEED_SCHEMA)
        .parquet(own)
        .select(*FEED_COLUMNS)
        # rebalance: adaptive execution splits large weeks and packs small ones
        .hint("rebalance", "week_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_date")
        .parquet(table_path)
    )
    for path in left_over:
        files, mark = _file_system(spark, f"{path}/_APPLIED")
        files.create(mark).close()
    files, at = _file_system(spark, own)
    files.delete(at, True)

"""Pairing each week of a store with its earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["store_id", "week_date"]


def with_earlier_weeks(weekly: DataFrame, earlier: DataFrame, max_lag: int) -> DataFrame:
    """Each row of ``weekly`` beside the row of ``earlier`` k weeks before it, for k in 1..``max_lag``.

    Both hold one row per store_id and week_date.  Returns the columns of
    ``weekly``, lag_weeks and the other columns of ``earlier``; a lag without an
    earlier row is left out.  A window over each store's weeks finds the rows,
    so no table is copied once per lag before it is moved.
    """
    values = [c for c in earlier.columns if c not in KEYS]
    both = weekly.unionByName(earlier.select(*KEYS, F.struct(*values).alias("_earlier")), allowMissingColumns=True)
    store = Window.partitionBy("store_id").orderBy(F.unix_date("week_date"))
    lags = [
        F.struct(F.lit(k).alias("lag_weeks"), F.first("_earlier", ignorenulls=True).over(store.rangeBetween(-7 * k, -7 * k)).alias("_found"))
        for k in range(1, max_lag + 1)
    ]
    found = both.dropna(subset=KEYS).withColumn("_lags", F.array(*lags)).where("_earlier IS NULL")
    return found.select(*weekly.columns, F.inline("_lags")).where("_found IS NOT NULL").select(*weekly.columns, "lag_weeks", "_found.*")

"""Load checks: how the feed met its dimensions, validation and quarantine.

Existence tests ("is this store listed?", "does this store-week have
indicators?") join against the distinct keys of the dimension, so they never
multiply feed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_missing, is_present, normalized_store_type
from tillroll.operators.load import WIDE_CTE
from tillroll.sources.schemas import FEED_COLUMNS


def _listed_stores(stores: DataFrame) -> DataFrame:
    keys = stores.select(F.col("store_id").alias("_sk")).distinct().withColumn("_listed", F.lit(True))
    return keys


def _feature_keys(features: DataFrame) -> DataFrame:
    keys = (
        features.select(
            F.col("store_id").alias("_fk_s"),
            F.col("week_date").alias("_fk_w"),
            F.col("is_holiday").alias("_fk_h"),
        )
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    return keys


def flag_listed(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds boolean ``listed``: the feed row's store is on the store list."""
    k = _listed_stores(stores)
    return feed.join(k, feed["store_id"] == k["_sk"], "left").select(
        *[feed[c] for c in feed.columns], F.coalesce(k["_listed"], F.lit(False)).alias("listed")
    )


def flag_covered(feed: DataFrame, features: DataFrame) -> DataFrame:
    """Adds boolean ``covered``: some indicator row has the same store, week and flag."""
    k = _feature_keys(features)
    cond = (
        (feed["store_id"] == k["_fk_s"])
        & (feed["week_date"] == k["_fk_w"])
        & feed["is_holiday"].eqNullSafe(k["_fk_h"])
    )
    return feed.join(k, cond, "left").select(
        *[feed[c] for c in feed.columns], F.coalesce(k["_covered"], F.lit(False)).alias("covered")
    )


def load_quality_summary(feed: DataFrame, stores: DataFrame, features: DataFrame, wide: DataFrame) -> DataFrame:
    """One row of counts on how the load treated the feed.

    ``wide`` is the load's output; the store and indicator match tests are
    made on its rows against the distinct dimension keys.
    """
    w = flag_covered(flag_listed(wide.select(*FEED_COLUMNS), stores), features)
    from_wide = w.select(
        F.lit(1).alias("wide_rows"),
        F.col("store_id").alias("_store"),
        (~F.col("listed")).cast("int").alias("rows_without_store"),
        (~F.col("covered")).cast("int").alias("rows_without_features"),
        F.lit(0).alias("dropped_rows"),
        (F.col("weekly_sales") < 0).cast("int").alias("negative_rows"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).cast("int").alias("holiday_rows"),
    )
    from_feed = feed.where(is_missing("weekly_sales")).select(
        F.lit(0).alias("wide_rows"),
        F.lit(None).cast("long").alias("_store"),
        F.lit(0).alias("rows_without_store"),
        F.lit(0).alias("rows_without_features"),
        F.lit(1).alias("dropped_rows"),
        F.lit(0).alias("negative_rows"),
        F.lit(0).alias("holiday_rows"),
    )
    counts = ["wide_rows", "rows_without_store", "rows_without_features", "dropped_rows", "negative_rows", "holiday_rows"]
    agg = from_wide.unionByName(from_feed).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.count_distinct("_store").alias("distinct_stores"),
    )
    return agg.select(
        "wide_rows",
        "distinct_stores",
        "rows_without_store",
        "rows_without_features",
        "dropped_rows",
        "negative_rows",
        "holiday_rows",
    )


def feature_coverage_by_store(feed: DataFrame, features: DataFrame) -> DataFrame:
    """Per store: feed rows with sales, how many found their week's indicators, share."""
    f = flag_covered(feed.where(is_present("weekly_sales")), features)
    return (
        f.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("covered").alias("covered_rows"))
        .withColumn("coverage", F.col("covered_rows") / F.col("rows"))
    )


def holiday_flag_mismatch(feed: DataFrame, features: DataFrame) -> DataFrame:
    """Store-weeks whose indicator rows all carry a different holiday flag.

    Per store-week the indicators are reduced to which flags they carry
    (true, false, NULL), so the join with the feed never multiplies rows.
    """
    flags = features.groupBy("store_id", "week_date").agg(
        F.bool_or(F.col("is_holiday") == F.lit(True)).alias("_t"),
        F.bool_or(F.col("is_holiday") == F.lit(False)).alias("_f"),
        F.bool_or(F.col("is_holiday").isNull()).alias("_n"),
    )
    h = F.col("is_holiday")
    matched = (
        F.when(h.isNull(), F.coalesce(F.col("_n"), F.lit(False)))
        .when(h, F.coalesce(F.col("_t"), F.lit(False)))
        .otherwise(F.coalesce(F.col("_f"), F.lit(False)))
    )
    return (
        feed.where(is_present("weekly_sales"))
        .join(flags, ["store_id", "week_date"], "inner")
        .where(~matched)
        .groupBy("store_id", "week_date")
        .agg(F.count(F.lit(1)).alias("unmatched_rows"))
    )


def dimension_key_duplicates(stores: DataFrame, features: DataFrame) -> DataFrame:
    """Join keys repeated on the right-hand side of the load, with their copies."""
    s = (
        stores.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit("store_master").alias("table_name"),
            "store_id",
            F.lit(None).cast("date").alias("week_date"),
            "copies",
        )
    )
    x = (
        features.groupBy("store_id", "week_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit("store_week_features").alias("table_name"), "store_id", "week_date", "copies")
    )
    return s.unionByName(x)


def clean_store_list(stores: DataFrame) -> DataFrame:
    """One row per listed store: format code trimmed and upper-cased, listings collapsed."""
    return stores.groupBy("store_id").agg(
        F.min(normalized_store_type()).alias("store_type"),
        F.max("store_size").alias("store_size"),
        F.count(F.lit(1)).alias("listings"),
    )


REASONS = ["missing_sales", "missing_holiday_flag", "unknown_store"]


def validate_feed(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Every feed row with ``reason``: the first rule it breaks, or NULL.

    Rules in order: missing_sales (NULL or NaN), missing_holiday_flag,
    unknown_store (not on the store list).
    """
    f = flag_listed(feed.select(*FEED_COLUMNS), stores)
    reason = (
        F.when(is_missing("weekly_sales"), F.lit("missing_sales"))
        .when(F.col("is_holiday").isNull(), F.lit("missing_holiday_flag"))
        .when(~F.col("listed"), F.lit("unknown_store"))
    )
    return f.select(*FEED_COLUMNS, reason.alias("reason"))


def load_audit_counts(feed: DataFrame, stores: DataFrame, features: DataFrame, wide: DataFrame) -> DataFrame:
    """Row counts of the three inputs and of the wide table, one row each."""
    def cnt(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return (
        cnt(feed, "dept_weekly")
        .unionByName(cnt(stores, "store_master"))
        .unionByName(cnt(features, "store_week_features"))
        .unionByName(cnt(wide, "weekly_sales_wide"))
    )



# Reference SQL (DuckDB) for the queries above; see tillroll.operators.load.WIDE_CTE.
_PRES = "(weekly_sales IS NOT NULL AND NOT isnan(weekly_sales))"
_XKEY = """EXISTS (SELECT 1 FROM store_week_features x WHERE x.store_id = f.store_id
           AND x.week_date = f.week_date AND x.is_holiday IS NOT DISTINCT FROM f.is_holiday)"""

LOAD_QUALITY_SUMMARY_SQL = "WITH " + WIDE_CTE + f"""
SELECT count(*) AS wide_rows, count(DISTINCT store_id) AS distinct_stores,
       count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM store_master)) AS rows_without_store,
       count(*) FILTER (WHERE NOT {_XKEY}) AS rows_without_features,
       (SELECT count(*) FROM dept_weekly WHERE NOT {_PRES}) AS dropped_rows,
       count(*) FILTER (WHERE weekly_sales < 0) AS negative_rows,
       count(*) FILTER (WHERE is_holiday) AS holiday_rows
FROM w f
"""

FEATURE_COVERAGE_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS rows, count(*) FILTER (WHERE {_XKEY}) AS covered_rows,
       count(*) FILTER (WHERE {_XKEY}) / count(*) AS coverage
FROM dept_weekly f WHERE {_PRES} GROUP BY store_id
"""

HOLIDAY_FLAG_MISMATCH_SQL = f"""
SELECT store_id, week_date, count(*) AS unmatched_rows
FROM dept_weekly f
WHERE {_PRES}
  AND EXISTS (SELECT 1 FROM store_week_features x WHERE x.store_id = f.store_id AND x.week_date = f.week_date)
  AND NOT {_XKEY}
GROUP BY store_id, week_date
"""

DIMENSION_KEY_DUPLICATES_SQL = """
SELECT 'store_master' AS table_name, store_id, CAST(NULL AS DATE) AS week_date, count(*) AS copies
FROM store_master GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'store_week_features', store_id, week_date, count(*)
FROM store_week_features GROUP BY store_id, week_date HAVING count(*) > 1
"""

VALIDATE_AND_QUARANTINE_FEED_SQL = f"""
SELECT f.*, CASE WHEN NOT {_PRES} THEN 'missing_sales'
                 WHEN is_holiday IS NULL THEN 'missing_holiday_flag'
                 WHEN store_id NOT IN (SELECT store_id FROM store_master) THEN 'unknown_store' END AS reason
FROM dept_weekly f
"""

LOAD_AUDIT_SQL = "WITH " + WIDE_CTE + """
SELECT 'dept_weekly' AS table_name, (SELECT count(*) FROM dept_weekly) AS row_count
UNION ALL SELECT 'store_master', (SELECT count(*) FROM store_master)
UNION ALL SELECT 'store_week_features', (SELECT count(*) FROM store_week_features)
UNION ALL SELECT 'weekly_sales_wide', (SELECT count(*) FROM w)
"""

"""Building the wide weekly sales table from the feed and its dimensions.

The wide table (W) is every feed row with its store attributes and its
same-week indicators, rows without a sales value dropped.  Joins are left
joins, so a feed row is never lost; repeated keys on the right multiply rows,
exactly as a relational left join does.  The cleaned table (C) is W with
identical rows kept once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import cents, is_present, sum_cents
from tillroll.sources.schemas import FEED_COLUMNS, INDICATORS, WIDE_COLUMNS

#: Feed rows that one task is dealt where several steps keep them in memory at once.
PART_ROWS = 250_000


def drop_missing_sales(feed: DataFrame, value: str = "weekly_sales") -> DataFrame:
    """Rows whose value is neither NULL nor NaN; zero and negative stay.

    Written as a plain predicate (not ``dropna``) so it reaches the Parquet
    scan as a pushed filter.
    """
    return feed.where(is_present(value))


def enrich_with_stores(
    feed: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Left-join store type and size on store_id.

    An unlisted store keeps one row with NULL attributes; a store listed k
    times gives k rows.  Values pass through untrimmed.
    """
    s = stores.select(
        F.col("store_id").alias("_store_key"), "store_type", "store_size"
    )
    cols = feed.columns
    return feed.join(s, feed["store_id"] == s["_store_key"], "left").select(
        *[feed[c] for c in cols], s["store_type"], s["store_size"]
    )


def enrich_with_features(
    df: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Left-join the indicators on store_id, week_date and is_holiday.

    A NULL flag matches a NULL flag; true never matches false.  No match gives
    NULL indicators, k matches give k rows.
    """
    x = features.select(
        F.col("store_id").alias("_store_key"),
        F.col("week_date").alias("_week_key"),
        F.col("is_holiday").alias("_flag_key"),
        *INDICATORS,
    )
    cond = (
        (df["store_id"] == x["_store_key"])
        & (df["week_date"] == x["_week_key"])
        & df["is_holiday"].eqNullSafe(x["_flag_key"])
    )
    return df.join(x, cond, "left").select(
        *[df[c] for c in df.columns], *[x[c] for c in INDICATORS]
    )


def build_wide(
    feed: DataFrame,
    stores: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """The wide table W: feed + store attributes + indicators, sales present.

    The sales filter is applied to the feed first; it commutes with both left
    joins, so it is pushed to the scan and the joins see fewer rows.
    """
    valid = drop_missing_sales(feed.select(*FEED_COLUMNS))
    with_stores = enrich_with_stores(valid, stores)
    wide = enrich_with_features(with_stores, features)
    return wide.select(*WIDE_COLUMNS)


def build_clean(
    feed: DataFrame,
    stores: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """The cleaned table C: each distinct row of W once (NULL equals NULL).

    Every column of the store list and of the indicator table reaches W, so
    two W rows are identical exactly when their feed rows, store rows and
    indicator rows are.  Deduplicating each input before the joins therefore
    gives distinct(W) while shuffling the six feed columns instead of sixteen,
    and the small dimension distincts cost next to nothing.  The feed distinct
    hashes whole rows, so a store holding a large share of the feed is still
    spread over all tasks.
    """
    valid = drop_missing_sales(feed.select(*FEED_COLUMNS)).distinct()
    return build_wide(
        valid,
        stores.distinct(),
        features.distinct(),
    )


def wide_totals(feed: DataFrame, stores: DataFrame, features: DataFrame, *by: str) -> DataFrame:
    """Number of rows and sum of sales of W for each store, week, holiday flag and feed column in ``by``.

    All feed rows of such a key meet the same store listings and indicator
    rows, so only the number of matches is joined, not the matches themselves.
    Without ``by`` the rows are totalled before that.  With it there are about
    as many keys as rows, and a key may come in several parts to be added up.
    Returns store_id, week_date, is_holiday, ``by``, ``rows`` and ``cents``.
    """
    count = F.count(F.lit(1))
    keys = ["store_id", "week_date", "is_holiday"]
    f = drop_missing_sales(feed)
    if by:
        f = f.select(*keys, *by, F.lit(1).cast("long").alias("_rows"), cents("weekly_sales").cast("decimal(20,0)").alias("_cents"))
    else:
        f = f.groupBy(*keys).agg(count.alias("_rows"), sum_cents("weekly_sales").alias("_cents"))
    s = stores.groupBy(F.col("store_id").alias("_listed")).agg(count.alias("_listings"))
    # One row per store-week, so that totals already dealt out by store and week stay where they are.
    flag = F.col("is_holiday")
    x = features.groupBy(F.col("store_id").alias("_store_id"), F.col("week_date").alias("_week_date")).agg(
        F.count_if(flag).alias("_holiday"), F.count_if(~flag).alias("_other"), F.count_if(flag.isNull()).alias("_unknown")
    )
    same_week = (F.col("store_id") == F.col("_store_id")) & (F.col("week_date") == F.col("_week_date"))
    indicators = F.when(flag, F.col("_holiday")).when(~flag, F.col("_other")).otherwise(F.col("_unknown"))
    matches = F.coalesce("_listings", F.lit(1)) * F.greatest(indicators, F.lit(1))
    return (
        f.join(s, F.col("store_id") == F.col("_listed"), "left")
        .join(x, same_week, "left")
        .select(*keys, *by, (F.col("_rows") * matches).alias("rows"), (F.col("_cents") * matches).alias("cents"))
    )


def clean_totals(feed: DataFrame, stores: DataFrame, features: DataFrame, *by: str) -> DataFrame:
    """What :func:`wide_totals` says of W, for the cleaned table C.

    The feed is dealt out by store and week once; finding its distinct rows,
    totalling them and counting their matches then move no row again.  As these
    steps share a task's memory, the parts are not merged into fewer large ones,
    and a larger feed, whose rows are counted first, gives more parts.
    """
    parts = max(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(feed.count() / PART_ROWS))
    valid = drop_missing_sales(feed.select(*FEED_COLUMNS)).repartition(parts, "store_id", "week_date").distinct()
    return wide_totals(valid, stores.distinct(), features.distinct(), *by)


def sales_cents(df: DataFrame, where: Column | None = None) -> Column:
    """Sum of sales in cents over rows, or over totals of rows."""
    if "cents" not in df.columns:
        return sum_cents("weekly_sales", where)
    return F.sum("cents" if where is None else F.when(where, F.col("cents")))


def sales_rows(df: DataFrame, where: Column | None = None) -> Column:
    """Number of rows, or of those behind totals of rows."""
    if "cents" not in df.columns:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    return F.coalesce(F.sum("rows" if where is None else F.when(where, F.col("rows"))), F.lit(0))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing all columns with NULL equal to NULL."""
    return df.distinct()


def fill_markdowns(wide: DataFrame, fill_value: float = 0.0) -> DataFrame:
    """Missing (NULL or NaN) markdowns replaced by ``fill_value``."""
    from tillroll.sources.schemas import MARKDOWNS

    return wide.withColumns(
        {
            c: F.when(is_present(c), F.col(c)).otherwise(F.lit(float(fill_value)))
            for c in MARKDOWNS
        }
    ).select(*wide.columns)


# Reference SQL (DuckDB) for the wide table W and its cleaned form C, over the
# views dept_weekly, store_master and store_week_features.  Query oracles
# start with "WITH " + WIDE_CTE.
WIDE_CTE = """
w AS (
  SELECT f.store_id, f.dept_id, f.week_date, f.weekly_sales, f.is_holiday, f.loaded_at,
         s.store_type, s.store_size,
         x.fuel_price, x.markdown1, x.markdown2, x.markdown3, x.markdown4, x.markdown5,
         x.cpi, x.unemployment
  FROM dept_weekly f
  LEFT JOIN store_master s ON f.store_id = s.store_id
  LEFT JOIN store_week_features x
    ON f.store_id = x.store_id AND f.week_date = x.week_date
   AND f.is_holiday IS NOT DISTINCT FROM x.is_holiday
  WHERE f.weekly_sales IS NOT NULL AND NOT isnan(f.weekly_sales)
),
c AS (SELECT DISTINCT * FROM w)
"""

LOAD_WEEKLY_SALES_SQL = "WITH " + WIDE_CTE + "SELECT * FROM w"

DEDUPE_WEEKLY_SALES_SQL = "WITH " + WIDE_CTE + "SELECT * FROM c"

DROP_MISSING_SALES_SQL = """
SELECT * FROM dept_weekly WHERE weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)
"""

ENRICH_WITH_STORES_SQL = """
SELECT f.*, s.store_type, s.store_size
FROM dept_weekly f LEFT JOIN store_master s ON f.store_id = s.store_id
"""

ENRICH_WITH_FEATURES_SQL = """
SELECT f.*, x.fuel_price, x.markdown1, x.markdown2, x.markdown3, x.markdown4, x.markdown5,
       x.cpi, x.unemployment
FROM dept_weekly f LEFT JOIN store_week_features x
  ON f.store_id = x.store_id AND f.week_date = x.week_date
 AND f.is_holiday IS NOT DISTINCT FROM x.is_holiday
"""

FILL_MARKDOWNS_SQL = "WITH " + WIDE_CTE + """
SELECT * REPLACE (
  CASE WHEN markdown1 IS NULL OR isnan(markdown1) THEN 0.0 ELSE markdown1 END AS markdown1,
  CASE WHEN markdown2 IS NULL OR isnan(markdown2) THEN 0.0 ELSE markdown2 END AS markdown2,
  CASE WHEN markdown3 IS NULL OR isnan(markdown3) THEN 0.0 ELSE markdown3 END AS markdown3,
  CASE WHEN markdown4 IS NULL OR isnan(markdown4) THEN 0.0 ELSE markdown4 END AS markdown4,
  CASE WHEN markdown5 IS NULL OR isnan(markdown5) THEN 0.0 ELSE markdown5 END AS markdown5)
FROM w
"""

TYPED_FEED_SCAN_SQL = """
SELECT * REPLACE (CASE WHEN isnan(weekly_sales) THEN NULL ELSE weekly_sales END AS weekly_sales)
FROM dept_weekly
"""

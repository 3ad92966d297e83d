"""Feed history: restatements, current and as-of tables, lateness and gaps.

A feed key (store_id, dept_id, week_date) may be delivered several times.
The current version of a key is the row with the greatest loaded_at; on a
loaded_at tie the greater weekly_sales wins, NULL and NaN lowest.  A current
version without a sales value withdraws the key.

Choosing a version is a ``max`` over a struct whose fields are the ordering,
which Spark aggregates partially in every task; the result therefore does not
depend on how rows are batched, ordered or partitioned, and re-applying rows
already seen changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import cents, is_present, money_from_cents
from tillroll.functions.sql_text import CENTS
from tillroll.functions.sql_text import money as _money
from tillroll.sources.schemas import FEED_COLUMNS

KEY = ["store_id", "dept_id", "week_date"]
VALUE = "weekly_sales"


def version_order(first: bool = False) -> Column:
    """Struct whose maximum is the latest version (or, with ``first``, the earliest).

    Fields: loaded_at, then whether a sales value is present, then the value,
    then the remaining columns so that the choice is total.
    """
    present = is_present(VALUE)
    pres = present.cast("int")
    val = F.when(present, F.col(VALUE)).otherwise(F.lit(0.0))
    if first:
        # earliest loaded_at, and on a tie still the greatest sales value
        return F.struct(
            (-F.unix_micros("loaded_at")).alias("t"),
            pres.alias("p"),
            val.alias("v"),
            F.col("is_holiday").alias("h"),
            *[F.col(c).alias(f"_{c}") for c in FEED_COLUMNS],
        )
    return F.struct(
        F.col("loaded_at").alias("t"),
        pres.alias("p"),
        val.alias("v"),
        F.col("is_holiday").alias("h"),
        *[F.col(c).alias(f"_{c}") for c in FEED_COLUMNS],
    )


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per key: its current version, withdrawn keys included."""
    return feed.groupBy(*KEY).agg(F.max(version_order()).alias("_w")).select(
        *[F.col(f"_w._{c}").alias(c) for c in FEED_COLUMNS]
    )


def current_rows(versions: DataFrame) -> DataFrame:
    """Keys whose current version carries a sales value."""
    return versions.where(is_present(VALUE)).select(*FEED_COLUMNS)


def upsert_weekly_sales(feed: DataFrame) -> DataFrame:
    """The current weekly sales table: one row per key, latest version winning."""
    return current_rows(latest_versions(feed))


def _moment(time: str | dt.datetime | Column) -> Column:
    """A timestamp; text without an offset is read as UTC, whatever the session's time zone."""
    if isinstance(time, str):
        time = dt.datetime.fromisoformat(time)
        time = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    return time if isinstance(time, Column) else F.lit(time).cast("timestamp")


def sales_as_of(feed: DataFrame, as_of) -> DataFrame:
    """The current table as it stood at ``as_of``: only rows delivered by then."""
    return upsert_weekly_sales(feed.where(F.col("loaded_at") <= _moment(as_of)))


def sales_changes_between(feed: DataFrame, from_time, to_time) -> DataFrame:
    """What turns the current table of ``from_time`` into that of ``to_time``.

    One row per key that was inserted, deleted or delivered again in between,
    with the figure before and the row after.  Both states come from the same
    aggregation over the feed, so neither table is built or joined.
    """
    start, end = _moment(from_time), _moment(to_time)
    versions = feed.where(F.col("loaded_at") <= end).groupBy(*KEY).agg(
        F.max(F.when(F.col("loaded_at") <= start, version_order())).alias("old"), F.max(version_order()).alias("new")
    )
    had, has = F.coalesce(F.col("old.p") == 1, F.lit(False)), F.col("new.p") == 1
    change = (
        F.when(had & ~has, F.lit("delete"))
        .when(~had & has, F.lit("insert"))
        .when(had & (F.col("new.t") > F.col("old.t")), F.lit("update"))
    )
    return versions.withColumn("change", change).where("change IS NOT NULL").select(
        *KEY,
        "change",
        F.when(had, F.col(f"old._{VALUE}")).alias("old_sales"),
        *[F.when(has, F.col(f"new._{c}")).alias(c) for c in (VALUE, "is_holiday", "loaded_at")],
    )


def restated_keys(feed: DataFrame) -> DataFrame:
    """Keys delivered in two or more versions, with first and last arrival.

    A version is a distinct (weekly_sales, is_holiday, loaded_at); NULL equals
    NULL and NaN equals NaN, so exact copies count once.
    """
    version = F.struct(VALUE, "is_holiday", "loaded_at")
    return (
        feed.groupBy(*KEY)
        .agg(
            F.count_distinct(version).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("versions") >= 2)
    )


def restatement_impact_by_week(feed: DataFrame) -> DataFrame:
    """Per week: keys whose latest value differs from the first, and both totals.

    A missing (NULL or NaN) value counts as 0.
    """
    counted = F.when(is_present(VALUE), cents(VALUE)).otherwise(F.lit(0).cast("long"))
    per_key = feed.withColumn("_c", counted).groupBy(*KEY).agg(
        F.max(F.struct(version_order(first=True).alias("o"), F.col("_c").alias("c"))).alias("_first"),
        F.max(F.struct(version_order().alias("o"), F.col("_c").alias("c"))).alias("_latest"),
    )
    per_key = per_key.select("week_date", F.col("_first.c").alias("_f"), F.col("_latest.c").alias("_l"))
    return per_key.groupBy("week_date").agg(
        F.count_if(F.col("_f") != F.col("_l")).alias("restated_keys"),
        money_from_cents(F.sum("_f")).alias("first_total"),
        money_from_cents(F.sum("_l")).alias("latest_total"),
        money_from_cents(F.sum(F.col("_l") - F.col("_f"))).alias("change"),
    )


_MICROS_PER_DAY = 86_400 * 1_000_000


def late_arrivals(feed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per store: rows, late rows (delay over ``late_days``), share and worst delay in days.

    Delay is loaded_at minus midnight UTC at the start of week_date, computed
    on epoch microseconds so the session time zone does not matter.
    """
    delay = F.unix_micros("loaded_at") - F.unix_date("week_date").cast("long") * _MICROS_PER_DAY
    return (
        feed.withColumn("_d", delay)
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("_d") > late_days * _MICROS_PER_DAY).alias("late_rows"),
            F.max("_d").alias("_max"),
        )
        .select(
            "store_id",
            "total_rows",
            "late_rows",
            (F.col("late_rows") / F.col("total_rows")).alias("late_share"),
            F.floor(F.col("_max") / F.lit(_MICROS_PER_DAY)).cast("long").alias("max_delay_days"),
        )
    )


def series_gaps(feed: DataFrame) -> DataFrame:
    """Per store-department series: first and last week, weeks present, weeks missing."""
    return (
        feed.where(is_present(VALUE))
        .groupBy("store_id", "dept_id")
        .agg(
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
            F.count_distinct("week_date").alias("weeks_present"),
        )
        .withColumn(
            "missing_weeks",
            (F.floor(F.datediff("last_week", "first_week") / 7) + 1 - F.col("weeks_present")).cast("long"),
        )
    )


# Reference SQL (DuckDB) for the queries above.
_PRES = "(weekly_sales IS NOT NULL AND NOT isnan(weekly_sales))"
_LATEST = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store_id, dept_id, week_date
    ORDER BY loaded_at DESC, {_PRES} DESC, CASE WHEN {_PRES} THEN weekly_sales END DESC NULLS LAST,
             is_holiday DESC NULLS LAST) AS rn
  FROM dept_weekly {{where}}) WHERE rn = 1
"""

UPSERT_WEEKLY_SALES_SQL = f"SELECT * FROM ({_LATEST.format(where='')}) WHERE {_PRES}"

SALES_AS_OF_SQL = f"""SELECT * FROM ({_LATEST.format(where="WHERE loaded_at <= TIMESTAMPTZ '2023-07-01 00:00:00+00'")}) WHERE {_PRES}"""

_STATE = f"SELECT * FROM ({_LATEST}) WHERE {_PRES}"
SALES_CHANGES_BETWEEN_SQL = f"""
WITH a AS ({_STATE.format(where="WHERE loaded_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00'")}),
b AS ({_STATE.format(where="WHERE loaded_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")})
SELECT store_id, dept_id, week_date,
       CASE WHEN a.loaded_at IS NULL THEN 'insert' WHEN b.loaded_at IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.weekly_sales AS old_sales, b.weekly_sales, b.is_holiday, b.loaded_at
FROM a FULL JOIN b USING (store_id, dept_id, week_date)
WHERE a.loaded_at IS NULL OR b.loaded_at IS NULL OR b.loaded_at > a.loaded_at
"""

RESTATED_KEYS_SQL = """
SELECT store_id, dept_id, week_date, count(DISTINCT (weekly_sales, is_holiday, loaded_at)) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM dept_weekly GROUP BY ALL HAVING count(DISTINCT (weekly_sales, is_holiday, loaded_at)) >= 2
"""

RESTATEMENT_IMPACT_BY_WEEK_SQL = f"""
WITH v AS (
  SELECT store_id, dept_id, week_date, CASE WHEN {_PRES} THEN {CENTS} ELSE 0 END AS c,
         row_number() OVER (PARTITION BY store_id, dept_id, week_date
           ORDER BY loaded_at ASC, {_PRES} DESC, CASE WHEN {_PRES} THEN weekly_sales END DESC NULLS LAST) AS r_first,
         row_number() OVER (PARTITION BY store_id, dept_id, week_date
           ORDER BY loaded_at DESC, {_PRES} DESC, CASE WHEN {_PRES} THEN weekly_sales END DESC NULLS LAST) AS r_last
  FROM dept_weekly),
k AS (SELECT store_id, dept_id, week_date,
             max(c) FILTER (WHERE r_first = 1) AS f, max(c) FILTER (WHERE r_last = 1) AS l
      FROM v GROUP BY ALL)
SELECT week_date, count(*) FILTER (WHERE f <> l) AS restated_keys,
       {_money("sum(f)")} AS first_total, {_money("sum(l)")} AS latest_total, {_money("sum(l - f)")} AS change
FROM k GROUP BY week_date
"""

LATE_ARRIVALS_SQL = """
SELECT store_id, count(*) AS total_rows, count(*) FILTER (WHERE d > 7 * 86400000000) AS late_rows,
       count(*) FILTER (WHERE d > 7 * 86400000000) / count(*) AS late_share,
       CAST(floor(max(d) / 86400000000) AS BIGINT) AS max_delay_days
FROM (SELECT store_id, epoch_us(loaded_at) - CAST(date_diff('day', DATE '1970-01-01', week_date) AS BIGINT) * 86400000000 AS d
      FROM dept_weekly)
GROUP BY store_id
"""

SERIES_GAPS_SQL = f"""
SELECT store_id, dept_id, min(week_date) AS first_week, max(week_date) AS last_week,
       count(DISTINCT week_date) AS weeks_present,
       CAST(floor(date_diff('day', min(week_date), max(week_date)) / 7) + 1 - count(DISTINCT week_date) AS BIGINT) AS missing_weeks
FROM dept_weekly WHERE {_PRES} GROUP BY store_id, dept_id
"""

"""Headline KPIs, group totals and rankings.

All money sums run over exact integer cents (see ``tillroll.functions``);
rankings order on the exact figure and break ties by the smaller key, so
results are repeatable however the data is partitioned.  Top-k results are
``orderBy(...).limit(k)``, which Spark executes as a distributed top-k
(``TakeOrderedAndProject``) without sorting the whole input.

Figures by store, week and holiday flag alone take either the rows of the wide
table or its totals by those three (``tillroll.operators.load.wide_totals``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    holiday_label,
    is_present,
    mean_from_cents,
    money_from_cents,
    normalized_store_type,
    round_half_away,
    safe_divide,
    sum_cents,
)
from tillroll.functions.lags import with_earlier_weeks
from tillroll.functions.sql_text import CENTS
from tillroll.functions.sql_text import mean as _m
from tillroll.functions.sql_text import money as _money
from tillroll.functions.sql_text import round_ratio as _rr
from tillroll.operators.load import WIDE_CTE, sales_cents, sales_rows
from tillroll.sources.schemas import MARKDOWNS

VALUE = "weekly_sales"


def overall_kpis(wide: DataFrame) -> DataFrame:
    """One row: total in billions to 4 places and mean per row to 2 places."""
    agg = wide.agg(sales_cents(wide).alias("s"), sales_rows(wide).alias("n"))
    return agg.select(
        (round_half_away(F.col("s"), F.lit(10**7)) / F.lit(1e4)).alias("total_billions"),
        (round_half_away(F.col("s"), F.col("n")) / F.lit(100.0)).alias("mean_sales"),
    )


def total_by(df: DataFrame, *keys: str) -> DataFrame:
    """Exact total sales per group: keys, total."""
    return df.groupBy(*keys).agg(money_from_cents(sales_cents(df)).alias("total"))


def mean_by(df: DataFrame, *keys: str) -> DataFrame:
    """Exact mean sales per row per group: keys, mean_sales."""
    return df.groupBy(*keys).agg(
        mean_from_cents(sales_cents(df), sales_rows(df)).alias("mean_sales")
    )


def total_by_date(clean: DataFrame) -> DataFrame:
    """Total sales per week, in week order."""
    return total_by(clean, "week_date").orderBy("week_date")


def mean_by_date(clean: DataFrame) -> DataFrame:
    """Unrounded mean sales per row per week."""
    return mean_by(clean, "week_date")


def mean_by_date_rounded(wide: DataFrame) -> DataFrame:
    """Mean sales per row per week rounded to cents, in week order."""
    return (
        wide.groupBy("week_date")
        .agg(sales_cents(wide).alias("s"), sales_rows(wide).alias("n"))
        .select(
            "week_date",
            (round_half_away(F.col("s"), F.col("n")) / F.lit(100.0)).alias("mean_sales"),
        )
        .orderBy("week_date")
    )


def total_by_store(clean: DataFrame) -> DataFrame:
    """Total sales per store, unlisted stores included."""
    return total_by(clean, "store_id")


def holiday_mean(clean: DataFrame) -> DataFrame:
    """Mean sales per row for holiday and other weeks, highest mean first.

    Labels follow the flag value; rows with a NULL flag are left out.
    """
    return (
        clean.where(F.col("is_holiday").isNotNull())
        .withColumn("label", holiday_label())
        .groupBy("label")
        .agg(mean_from_cents(sales_cents(clean), sales_rows(clean)).alias("mean_sales"))
        .orderBy(F.desc("mean_sales"), "label")
    )


def _ranked_totals(df: DataFrame, key: str, k: int, ascending: bool) -> DataFrame:
    t = df.groupBy(key).agg(sales_cents(df).alias("_c"))
    order = F.asc("_c") if ascending else F.desc("_c")
    return (
        t.orderBy(order, F.asc(key))
        .limit(k)
        .select(key, money_from_cents(F.col("_c")).alias("total"))
    )


def top_stores_by_total(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the greatest total; ties by smaller store_id."""
    return _ranked_totals(clean, "store_id", k, ascending=False)


def bottom_stores_by_total(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the smallest total; ties by smaller store_id."""
    return _ranked_totals(clean, "store_id", k, ascending=True)


def top_stores_by_scaled_total(wide: DataFrame, k: int = 10) -> DataFrame:
    """Top k stores by total in hundreds of millions, ranked on the rounded figure."""
    t = wide.groupBy("store_id").agg(sales_cents(wide).alias("_c"))
    scaled = (round_half_away(F.col("_c"), F.lit(10**8)) / F.lit(100.0)).alias(
        "total_hundred_millions"
    )
    return (
        t.select("store_id", scaled)
        .orderBy(F.desc("total_hundred_millions"), F.asc("store_id"))
        .limit(k)
    )


def top_stores_by_mean(wide: DataFrame, k: int = 10) -> DataFrame:
    """Top k stores by unrounded mean sales per row."""
    return mean_by(wide, "store_id").orderBy(F.desc("mean_sales"), "store_id").limit(k)


def total_by_store_type(clean: DataFrame) -> DataFrame:
    """Totals and means by normalised store format (NULL is its own group)."""
    return (
        clean.withColumn("store_format", normalized_store_type())
        .groupBy("store_format")
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.count(F.lit(1)).alias("rows"),
            sum_cents(VALUE).alias("_c"),
        )
        .select(
            "store_format",
            "stores",
            "rows",
            money_from_cents(F.col("_c")).alias("total"),
            mean_from_cents(F.col("_c"), F.col("rows")).alias("mean_sales"),
        )
    )


def total_by_dept(clean: DataFrame) -> DataFrame:
    """Per department code: stores selling it, rows and total sales."""
    return clean.groupBy("dept_id").agg(
        F.count_distinct("store_id").alias("stores"),
        F.count(F.lit(1)).alias("rows"),
        money_from_cents(sum_cents(VALUE)).alias("total"),
    )


def top_depts_by_total(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k department codes with the greatest total across all stores."""
    return _ranked_totals(clean, "dept_id", k, ascending=False)


def top_depts_per_store(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k leading departments of each store by total sales.

    The window runs over one row per (store, department), after aggregation,
    so even the largest store is a small partition.
    """
    t = clean.groupBy("store_id", "dept_id").agg(sum_cents(VALUE).alias("_c"))
    w = Window.partitionBy("store_id").orderBy(F.desc("_c"), F.asc("dept_id"))
    return (
        t.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("store_id", "dept_id", "rank", money_from_cents(F.col("_c")).alias("total"))
    )


def peak_week_by_store(clean: DataFrame) -> DataFrame:
    """Each store's best week: its date, total, the mean week and their ratio.

    Two partial aggregations: first per (store, week), then per store over one
    row per store-week.  The peak is ``max(struct(total, -day))``, a plain
    aggregate that picks the greatest total and, on a tie, the earliest week,
    so no window or sort over a store's weeks is needed.
    """
    weekly = clean.groupBy("store_id", "week_date").agg(sales_cents(clean).alias("_c"))
    per_store = weekly.groupBy("store_id").agg(
        F.max(F.struct(F.col("_c"), (-F.unix_date("week_date")).alias("_d"))).alias("_p"),
        F.sum("_c").alias("_s"),
        F.count(F.lit(1)).alias("_n"),
    )
    peak_c = F.col("_p._c")
    return per_store.select(
        "store_id",
        F.date_from_unix_date(-F.col("_p._d")).alias("peak_week"),
        money_from_cents(peak_c).alias("peak_total"),
        mean_from_cents(F.col("_s"), F.col("_n")).alias("mean_week_total"),
        # peak / (sum / weeks), from the exact sums
        safe_divide(peak_c.cast("double") * F.col("_n"), F.col("_s")).alias("peak_ratio"),
    )


def store_summary(clean: DataFrame) -> DataFrame:
    """One profile row per store: week span, weeks, departments, rows, total, mean."""
    return clean.groupBy("store_id").agg(
        F.min("week_date").alias("first_week"),
        F.max("week_date").alias("last_week"),
        F.count_distinct("week_date").alias("weeks"),
        F.count_distinct("dept_id").alias("depts"),
        F.count(F.lit(1)).alias("rows"),
        money_from_cents(sum_cents(VALUE)).alias("total"),
        mean_from_cents(sum_cents(VALUE), F.count(F.lit(1))).alias("mean_sales"),
    )


def negative_sales_by_store(clean: DataFrame) -> DataFrame:
    """Stores with negative weeks: rows, negative rows and their (negative) sum."""
    neg = F.col(VALUE) < 0
    return (
        clean.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(neg).alias("negative_rows"),
            money_from_cents(sum_cents(VALUE, neg)).alias("negative_total"),
        )
        .where(F.col("negative_rows") > 0)
    )


def sales_per_square_foot(clean: DataFrame) -> DataFrame:
    """Total sales per square foot per (store, listed size)."""
    return (
        clean.where(F.col("store_size").isNotNull() & (F.col("store_size") != 0))
        .groupBy("store_id", "store_size")
        .agg(sum_cents(VALUE).alias("_c"))
        .select(
            "store_id",
            "store_size",
            money_from_cents(F.col("_c")).alias("total"),
            (money_from_cents(F.col("_c")) / F.col("store_size")).alias("per_sqft"),
        )
    )


def store_dept_share(clean: DataFrame) -> DataFrame:
    """Each department's share of its store's total."""
    t = clean.groupBy("store_id", "dept_id").agg(sum_cents(VALUE).alias("_c"))
    stores = t.groupBy("store_id").agg(F.sum("_c").alias("_sc"))
    return t.join(stores, t["store_id"].eqNullSafe(stores["store_id"])).drop(stores["store_id"]).select(
        "store_id",
        "dept_id",
        money_from_cents(F.col("_c")).alias("total"),
        money_from_cents(F.col("_sc")).alias("store_total"),
        safe_divide(F.col("_c"), F.col("_sc")).alias("share"),
    )


def store_concentration(clean: DataFrame) -> DataFrame:
    """Every store ranked by total with its share and cumulative share.

    Stores are dealt out by ranges of their totals and ranked inside each range;
    the ranges' own counts and sums, one row each, give what lies ahead of them.
    The ranges are checkpointed, because they hold only for one execution.
    """
    t = clean.groupBy("store_id").agg(sales_cents(clean).alias("_c"))
    parts = int(t.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("_c"), F.asc("store_id")]
    ranged = t.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_c").alias("_s"))
        .select(
            "_range",
            F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_rows_ahead"),
            F.coalesce(F.sum("_s").over(ahead), F.lit(0)).alias("_sum_ahead"),
            F.sum("_s").over(Window.partitionBy()).alias("_grand"),
        )
    )
    return (
        ranged.withColumn("_row", F.row_number().over(local))
        .withColumn("_cum", F.sum("_c").over(local))
        .join(ranges, "_range")
        .select(
            "store_id",
            (F.col("_rows_ahead") + F.col("_row")).cast("long").alias("rank"),
            money_from_cents(F.col("_c")).alias("total"),
            safe_divide(F.col("_c"), F.col("_grand")).alias("share"),
            safe_divide(F.col("_sum_ahead") + F.col("_cum"), F.col("_grand")).alias("cumulative_share"),
        )
    )


def dept_markdown_lift(clean: DataFrame) -> DataFrame:
    """Per department: mean sales of markdown rows and of other rows, and the lift between them.

    A markdown row carries at least one markdown amount, whatever it is; a row
    without indicators is an other row.
    """
    marked = reduce(lambda a, b: a | b, [is_present(m) for m in MARKDOWNS])
    return holiday_lift(clean.withColumn("is_holiday", marked), "dept_id").withColumnRenamed("holiday_mean", "markdown_mean")


def holiday_lift(df: DataFrame, *keys: str) -> DataFrame:
    """Per group: holiday and other-week means and the lift between them.

    Rows with a NULL flag are left out.  lift is holiday mean / other mean - 1
    from the exact cent sums; NULL when a side has no rows or a zero total.
    """
    flag = F.col("is_holiday")
    agg = (
        df.where(flag.isNotNull())
        .groupBy(*keys)
        .agg(
            sales_cents(df, flag).alias("_hs"),
            sales_rows(df, flag).alias("_hn"),
            sales_cents(df, ~flag).alias("_os"),
            sales_rows(df, ~flag).alias("_on"),
        )
    )
    hm = mean_from_cents(F.col("_hs"), F.col("_hn"))
    om = mean_from_cents(F.col("_os"), F.col("_on"))
    # lift = (hs / hn) / (os / on) - 1, from the exact sums
    lift = safe_divide(
        F.col("_hs").cast("double") * F.col("_on"), F.col("_os").cast("double") * F.col("_hn")
    ) - 1
    return agg.select(
        *keys,
        hm.alias("holiday_mean"),
        om.alias("other_mean"),
        F.when((F.col("_hn") > 0) & (F.col("_on") > 0), lift).alias("lift"),
    )


def holiday_lift_by_store(clean: DataFrame) -> DataFrame:
    """Per store: holiday and other-week means and the lift between them."""
    return holiday_lift(clean, "store_id")


def holiday_lift_by_dept(clean: DataFrame) -> DataFrame:
    """Per department across all stores: holiday lift.

    Shows which departments carry the holiday weeks, whatever the store.
    """
    return holiday_lift(clean, "dept_id")


def holiday_lift_by_format(clean: DataFrame) -> DataFrame:
    """Per store format (type trimmed and upper-cased): holiday lift.

    Comparing formats rather than single stores shows whether a format as a
    whole gains in holiday weeks.  Rows of unlisted stores form the NULL
    format; a store listed under two formats counts under both, as its rows
    do in the wide table.
    """
    return holiday_lift(clean.withColumn("store_format", normalized_store_type()), "store_format")


def markdown_lagged_effect(clean: DataFrame, features: DataFrame, max_lag: int = 4) -> DataFrame:
    """Store-week sales k weeks after a markdown ran, against weeks after none did.

    For each markdown and k in 1..``max_lag``, a store-week is "after" the
    markdown when some indicator row delivered for the same store k weeks
    earlier has that markdown present (neither NULL nor NaN), and "not after"
    when the rows of that week all lack it.  Store-weeks with no indicator
    row k weeks earlier are left out.  Reports store-weeks and the exact mean
    store-week total per state.

    Each store-week meets the flags of its earlier weeks in a window over its
    store, and is counted by lag and set of flags before it is counted by
    markdown.
    """
    totals = clean.groupBy("store_id", "week_date").agg(sales_cents(clean).alias("_c"))
    flags = features.groupBy("store_id", "week_date").agg(
        *[F.bool_or(is_present(m)).alias(m) for m in MARKDOWNS]
    )
    states = with_earlier_weeks(totals, flags, max_lag).groupBy("lag_weeks", *MARKDOWNS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_c").alias("_s")
    )
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("markdown"), F.col(m).alias("markdown_present")) for m in MARKDOWNS]))
    return (
        states.select("lag_weeks", "_n", "_s", each)
        .groupBy("markdown", "lag_weeks", "markdown_present")
        .agg(F.sum("_n").alias("store_weeks"), F.sum("_s").alias("_s"))
        .select(
            "markdown",
            "lag_weeks",
            "markdown_present",
            "store_weeks",
            mean_from_cents(F.col("_s"), F.col("store_weeks")).alias("mean_sales"),
        )
    )


def markdown_presence_effect(clean: DataFrame) -> DataFrame:
    """Rows and mean sales with and without each markdown present.

    One aggregate pass computes all ten (markdown, present) states; the single
    result row is then unpivoted.
    """
    aggs = []
    for m in MARKDOWNS:
        for present in (True, False):
            cond = is_present(m) if present else ~is_present(m)
            tag = f"{m}_{int(present)}"
            aggs += [F.count_if(cond).alias(f"n_{tag}"), sum_cents(VALUE, cond).alias(f"s_{tag}")]
    row = clean.agg(*aggs)
    states = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("markdown"),
                    F.lit(present).alias("present"),
                    F.col(f"n_{m}_{int(present)}").alias("rows"),
                    F.col(f"s_{m}_{int(present)}").alias("s"),
                )
                for m in MARKDOWNS
                for present in (True, False)
            ]
        )
    ).alias("st")
    return (
        row.select(states)
        .select("st.*")
        .where(F.col("rows") > 0)
        .select("markdown", "present", "rows", mean_from_cents(F.col("s"), F.col("rows")).alias("mean_sales"))
    )


def calendar_rollup(clean: DataFrame) -> DataFrame:
    """Totals by year, quarter and month with subtotals and a grand total.

    Weeks are totalled first, so the rollup copies weeks instead of rows.
    """
    d = F.col("week_date")
    weeks = clean.groupBy("week_date").agg(sales_rows(clean).alias("_n"), sales_cents(clean).alias("_s"))
    g = (
        weeks.select(F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"), "_n", "_s")
        .rollup("year", "quarter", "month")
        .agg(
            F.grouping_id().alias("_gid"),
            F.sum("_n").alias("rows"),
            money_from_cents(F.sum("_s")).alias("total"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "month")
        .when(F.col("_gid") == 1, "quarter")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return g.select(
        level.alias("level"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        "rows",
        "total",
    )


def indicator_weekly_means(features: DataFrame) -> DataFrame:
    """Per week: stores reporting and the mean fuel price, CPI and unemployment.

    Means skip NULL and NaN values; repeated indicator rows all count.
    """

    def mean_of(c: str):
        return F.avg(F.when(is_present(c), F.col(c))).alias(f"mean_{c}")

    return features.groupBy("week_date").agg(
        F.count_distinct("store_id").alias("stores"),
        mean_of("fuel_price"),
        mean_of("cpi"),
        mean_of("unemployment"),
    )


# Reference SQL (DuckDB) for the queries above; see tillroll.operators.load.WIDE_CTE.

_W = "WITH " + WIDE_CTE

OVERALL_KPIS_SQL = _W + f"""
SELECT CAST({_rr("s", "10000000")} AS DOUBLE) / 10000 AS total_billions,
       CAST({_rr("s", "n")} AS DOUBLE) / 100 AS mean_sales
FROM (SELECT sum({CENTS}) AS s, count(*) AS n FROM w)
"""

TOTAL_BY_DATE_SQL = _W + f"SELECT week_date, {_money(f'sum({CENTS})')} AS total FROM c GROUP BY week_date ORDER BY week_date"

MEAN_BY_DATE_SQL = _W + f"SELECT week_date, {_m(f'sum({CENTS})', 'count(*)')} AS mean_sales FROM c GROUP BY week_date"

MEAN_BY_DATE_ROUNDED_SQL = _W + f"""
SELECT week_date, CAST({_rr("s", "n")} AS DOUBLE) / 100 AS mean_sales
FROM (SELECT week_date, sum({CENTS}) AS s, count(*) AS n FROM w GROUP BY week_date)
ORDER BY week_date
"""

TOTAL_BY_STORE_SQL = _W + f"SELECT store_id, {_money(f'sum({CENTS})')} AS total FROM c GROUP BY store_id"

HOLIDAY_MEAN_SQL = _W + f"""
SELECT CASE WHEN is_holiday THEN 'Holiday' ELSE 'Non-Holiday' END AS label,
       {_m(f'sum({CENTS})', 'count(*)')} AS mean_sales
FROM c WHERE is_holiday IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""

TOP_STORES_BY_TOTAL_SQL = _W + f"""
SELECT store_id, {_money("s")} AS total
FROM (SELECT store_id, sum({CENTS}) AS s FROM c GROUP BY store_id)
ORDER BY s DESC, store_id LIMIT 10
"""

BOTTOM_STORES_BY_TOTAL_SQL = _W + f"""
SELECT store_id, {_money("s")} AS total
FROM (SELECT store_id, sum({CENTS}) AS s FROM c GROUP BY store_id)
ORDER BY s ASC, store_id LIMIT 10
"""

TOP_STORES_BY_SCALED_TOTAL_SQL = _W + f"""
SELECT store_id, CAST({_rr("s", "100000000")} AS DOUBLE) / 100 AS total_hundred_millions
FROM (SELECT store_id, sum({CENTS}) AS s FROM w GROUP BY store_id)
ORDER BY total_hundred_millions DESC, store_id LIMIT 10
"""

TOP_STORES_BY_MEAN_SQL = _W + f"""
SELECT store_id, {_m(f'sum({CENTS})', 'count(*)')} AS mean_sales
FROM w GROUP BY store_id ORDER BY mean_sales DESC, store_id LIMIT 10
"""

TOTAL_BY_STORE_TYPE_SQL = _W + f"""
SELECT store_format, count(DISTINCT store_id) AS stores, count(*) AS rows,
       {_money(f'sum({CENTS})')} AS total, {_m(f'sum({CENTS})', 'count(*)')} AS mean_sales
FROM (SELECT *, nullif(upper(trim(store_type)), '') AS store_format FROM c)
GROUP BY store_format
"""

TOTAL_BY_DEPT_SQL = _W + f"""
SELECT dept_id, count(DISTINCT store_id) AS stores, count(*) AS rows, {_money(f'sum({CENTS})')} AS total
FROM c GROUP BY dept_id
"""

TOP_DEPTS_BY_TOTAL_SQL = _W + f"""
SELECT dept_id, {_money("s")} AS total
FROM (SELECT dept_id, sum({CENTS}) AS s FROM c GROUP BY dept_id)
ORDER BY s DESC, dept_id LIMIT 10
"""

TOP_DEPTS_PER_STORE_SQL = _W + f"""
SELECT store_id, dept_id, CAST(rank AS INTEGER) AS rank, {_money("s")} AS total FROM (
  SELECT store_id, dept_id, s,
         row_number() OVER (PARTITION BY store_id ORDER BY s DESC, dept_id) AS rank
  FROM (SELECT store_id, dept_id, sum({CENTS}) AS s FROM c GROUP BY store_id, dept_id))
WHERE rank <= 3
"""

PEAK_WEEK_BY_STORE_SQL = _W + f"""
SELECT store_id, peak_week, {_money("peak_s")} AS peak_total,
       {_m("total_s", "weeks")} AS mean_week_total,
       CASE WHEN total_s = 0 THEN NULL
            ELSE CAST(peak_s AS DOUBLE) / (CAST(total_s AS DOUBLE) / weeks) END AS peak_ratio
FROM (
  SELECT store_id, arg_max(week_date, (s, -epoch(week_date))) AS peak_week, max(s) AS peak_s,
         sum(s) AS total_s, count(*) AS weeks
  FROM (SELECT store_id, week_date, sum({CENTS}) AS s FROM c GROUP BY store_id, week_date)
  GROUP BY store_id)
"""

STORE_SUMMARY_SQL = _W + f"""
SELECT store_id, min(week_date) AS first_week, max(week_date) AS last_week,
       count(DISTINCT week_date) AS weeks, count(DISTINCT dept_id) AS depts, count(*) AS rows,
       {_money(f'sum({CENTS})')} AS total, {_m(f'sum({CENTS})', 'count(*)')} AS mean_sales
FROM c GROUP BY store_id
"""

NEGATIVE_SALES_BY_STORE_SQL = _W + f"""
SELECT store_id, count(*) AS rows, count(*) FILTER (WHERE weekly_sales < 0) AS negative_rows,
       {_money(f'sum({CENTS}) FILTER (WHERE weekly_sales < 0)')} AS negative_total
FROM c GROUP BY store_id HAVING count(*) FILTER (WHERE weekly_sales < 0) > 0
"""

SALES_PER_SQUARE_FOOT_SQL = _W + f"""
SELECT store_id, store_size, {_money("s")} AS total, {_money("s")} / store_size AS per_sqft
FROM (SELECT store_id, store_size, sum({CENTS}) AS s FROM c
      WHERE store_size IS NOT NULL AND store_size <> 0 GROUP BY store_id, store_size)
"""

STORE_DEPT_SHARE_SQL = _W + f"""
SELECT store_id, dept_id, {_money("s")} AS total, {_money("st")} AS store_total,
       CASE WHEN st = 0 THEN NULL ELSE CAST(s AS DOUBLE) / CAST(st AS DOUBLE) END AS share
FROM (SELECT store_id, dept_id, s, sum(s) OVER (PARTITION BY store_id) AS st
      FROM (SELECT store_id, dept_id, sum({CENTS}) AS s FROM c GROUP BY store_id, dept_id))
"""

STORE_CONCENTRATION_SQL = _W + f"""
SELECT store_id, rank, {_money("s")} AS total,
       CASE WHEN g = 0 THEN NULL ELSE CAST(s AS DOUBLE) / CAST(g AS DOUBLE) END AS share,
       CASE WHEN g = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(g AS DOUBLE) END AS cumulative_share
FROM (SELECT store_id, s,
             row_number() OVER (ORDER BY s DESC, store_id) AS rank,
             sum(s) OVER (ORDER BY s DESC, store_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(s) OVER () AS g
      FROM (SELECT store_id, sum({CENTS}) AS s FROM c GROUP BY store_id))
"""

HOLIDAY_LIFT_BY_STORE_SQL = _W + f"""
SELECT store_id, {_m("hs", "hn")} AS holiday_mean, {_m("os", "onr")} AS other_mean,
       CASE WHEN hn > 0 AND onr > 0 AND os <> 0
            THEN (CAST(hs AS DOUBLE) * onr) / (CAST(os AS DOUBLE) * hn) - 1 END AS lift
FROM (SELECT store_id,
             sum({CENTS}) FILTER (WHERE is_holiday) AS hs, count(*) FILTER (WHERE is_holiday) AS hn,
             sum({CENTS}) FILTER (WHERE NOT is_holiday) AS os, count(*) FILTER (WHERE NOT is_holiday) AS onr
      FROM c WHERE is_holiday IS NOT NULL GROUP BY store_id)
"""

DEPT_HOLIDAY_LIFT_SQL = _W + f"""
SELECT dept_id, {_m("hs", "hn")} AS holiday_mean, {_m("os", "onr")} AS other_mean,
       CASE WHEN hn > 0 AND onr > 0 AND os <> 0
            THEN (CAST(hs AS DOUBLE) * onr) / (CAST(os AS DOUBLE) * hn) - 1 END AS lift
FROM (SELECT dept_id,
             sum({CENTS}) FILTER (WHERE is_holiday) AS hs, count(*) FILTER (WHERE is_holiday) AS hn,
             sum({CENTS}) FILTER (WHERE NOT is_holiday) AS os, count(*) FILTER (WHERE NOT is_holiday) AS onr
      FROM c WHERE is_holiday IS NOT NULL GROUP BY dept_id)
"""

STORE_FORMAT_HOLIDAY_LIFT_SQL = _W + f"""
SELECT store_format, {_m("hs", "hn")} AS holiday_mean, {_m("os", "onr")} AS other_mean,
       CASE WHEN hn > 0 AND onr > 0 AND os <> 0
            THEN (CAST(hs AS DOUBLE) * onr) / (CAST(os AS DOUBLE) * hn) - 1 END AS lift
FROM (SELECT store_format,
             sum({CENTS}) FILTER (WHERE is_holiday) AS hs, count(*) FILTER (WHERE is_holiday) AS hn,
             sum({CENTS}) FILTER (WHERE NOT is_holiday) AS os, count(*) FILTER (WHERE NOT is_holiday) AS onr
      FROM (SELECT *, nullif(upper(trim(store_type)), '') AS store_format FROM c)
      WHERE is_holiday IS NOT NULL GROUP BY store_format)
"""

CALENDAR_ROLLUP_SQL = _W + f"""
SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, CAST(m AS INTEGER) AS month,
       count(*) AS rows, {_money(f'sum({CENTS})')} AS total
FROM (SELECT year(week_date) AS y, quarter(week_date) AS q, month(week_date) AS m, weekly_sales FROM c)
GROUP BY ROLLUP (y, q, m)
"""

INDICATOR_WEEKLY_MEANS_SQL = """
SELECT week_date, count(DISTINCT store_id) AS stores,
       avg(fuel_price) FILTER (WHERE NOT isnan(fuel_price)) AS mean_fuel_price,
       avg(cpi) FILTER (WHERE NOT isnan(cpi)) AS mean_cpi,
       avg(unemployment) FILTER (WHERE NOT isnan(unemployment)) AS mean_unemployment
FROM store_week_features GROUP BY week_date
"""

MARKDOWN_LAGGED_EFFECT_SQL = _W + f"""
, t AS (SELECT store_id, week_date, sum({CENTS}) AS s FROM c GROUP BY store_id, week_date)
, f AS (SELECT store_id, week_date,
               bool_or(markdown1 IS NOT NULL AND NOT isnan(markdown1)) AS markdown1,
               bool_or(markdown2 IS NOT NULL AND NOT isnan(markdown2)) AS markdown2,
               bool_or(markdown3 IS NOT NULL AND NOT isnan(markdown3)) AS markdown3,
               bool_or(markdown4 IS NOT NULL AND NOT isnan(markdown4)) AS markdown4,
               bool_or(markdown5 IS NOT NULL AND NOT isnan(markdown5)) AS markdown5
        FROM store_week_features GROUP BY store_id, week_date)
, p AS (SELECT t.s, k AS lag_weeks, f.* EXCLUDE (store_id, week_date)
        FROM t JOIN range(1, 5) r(k) ON TRUE
        JOIN f ON f.store_id = t.store_id AND f.week_date = CAST(t.week_date - INTERVAL (7 * k) DAY AS DATE))
""" + " UNION ALL ".join(
    f"""SELECT '{m}' AS markdown, lag_weeks, {m} AS markdown_present, count(*) AS store_weeks,
       {_m('sum(s)', 'count(*)')} AS mean_sales
FROM p GROUP BY lag_weeks, {m}
"""
    for m in MARKDOWNS
)

MARKDOWN_PRESENCE_EFFECT_SQL = _W + " UNION ALL ".join(
    f"""SELECT '{m}' AS markdown, p AS present, count(*) AS rows, {_m(f'sum({CENTS})', 'count(*)')} AS mean_sales
FROM (SELECT *, ({m} IS NOT NULL AND NOT isnan({m})) AS p FROM c) GROUP BY p
"""
    for m in MARKDOWNS
)

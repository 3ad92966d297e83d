"""Profiles of the wide table: columns, missing values, summary statistics,
duplicates, row counts and a repeatable preview.

Per-column profiles are one aggregate pass whose single result row is then
unpivoted into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.exprs import cents, is_present, mean_from_cents
from tillroll.operators.load import WIDE_CTE, drop_missing_sales, sales_rows
from tillroll.operators.quantiles import quantiles_of_counts, value_counts

VALUE = "weekly_sales"


def _float_col(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _unpivot_row(row: DataFrame, entries: list[tuple[str, ...]]) -> DataFrame:
    return row.select(F.explode(F.array(*[F.struct(*e) for e in entries])).alias("e")).select("e.*")


def loaded_row_count(wide: DataFrame) -> DataFrame:
    """One row: the number of rows of the table."""
    return wide.agg(sales_rows(wide).alias("row_count"))


def column_profile(wide: DataFrame) -> DataFrame:
    """Position, name, lower-case Spark type and count of present values per column."""
    aggs = []
    for c in wide.columns:
        present = is_present(c) if _float_col(wide, c) else F.col(c).isNotNull()
        aggs.append(F.count_if(present).alias(c))
    row = wide.agg(*aggs)
    entries = [
        (
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(wide.schema[c].dataType.simpleString().lower()).alias("data_type"),
            F.col(f"`{c}`").alias("present"),
        )
        for i, c in enumerate(wide.columns)
    ]
    return _unpivot_row(row, entries)


def missing_value_counts(wide: DataFrame) -> DataFrame:
    """Rows where each column is NULL (or NaN for floating-point columns)."""
    aggs = []
    for c in wide.columns:
        missing = ~is_present(c) if _float_col(wide, c) else F.col(c).isNull()
        aggs.append(F.count_if(missing).alias(c))
    row = wide.agg(*aggs)
    return _unpivot_row(
        row, [(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in wide.columns]
    )


DESCRIBED = [
    "store_id",
    "dept_id",
    VALUE,
    "store_size",
    "fuel_price",
    "markdown1",
    "markdown2",
    "markdown3",
    "markdown4",
    "markdown5",
    "cpi",
    "unemployment",
    "is_holiday",
    "week_date",
]


def _numeric(c: str):
    if c == "is_holiday":
        return F.col(c).cast("int").cast("double")
    if c == "week_date":
        return F.unix_date(F.col(c)).cast("double")
    return F.col(c).cast("double")


def describe_numeric(wide: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column.

    is_holiday counts as 1/0 and week_date as days since 1970-01-01 (no std).
    All figures come from how often each column holds each value.  Only the
    columns that differ from row to row are counted row by row; the others are
    the same for all departments of a store's week, which are counted first.
    """
    columns = columns or DESCRIBED
    of_row = [c for c in columns if c in (VALUE, "dept_id")]
    of_week = [c for c in columns if c not in of_row]
    parts = []
    if of_row:
        parts.append(_stacked(wide.withColumn("_n", F.lit(1).cast("long")), of_row))
    if of_week:
        parts.append(_stacked(wide.groupBy(*of_week).agg(F.count(F.lit(1)).alias("_n")), of_week))
    values = value_counts(reduce(DataFrame.unionByName, parts), "v", ["column_name"], weight="_n")

    v, n, name = F.col("_v"), F.col("_c"), F.col("column_name")
    in_cents = F.when(name == VALUE, cents("_v").cast("decimal(18,0)") * n)
    totals = values.groupBy("column_name").agg(
        F.sum("_c").alias("count"),
        F.when(name == VALUE, mean_from_cents(F.sum(in_cents), F.sum("_c"))).otherwise(F.sum(v * n) / F.sum("_c")).alias("mean"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    # One row per column, so the means go to every task.
    spread = (
        values.join(F.broadcast(totals.select("column_name", "mean")), "column_name")
        .where(name != "week_date")
        .groupBy("column_name")
        .agg(F.sqrt(F.try_divide(F.sum(n * (v - F.col("mean")) ** 2), F.sum("_c") - 1)).alias("std"))
    )
    quartiles = quantiles_of_counts(values, [0.25, 0.5, 0.75], ["column_name"]).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    names = wide.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(totals, "column_name", "left")
        .join(spread, "column_name", "left")
        .join(quartiles, "column_name", "left")
        .select("column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")
    )


def _stacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row (column_name, v) for each of ``columns``, beside _n."""
    pairs = [F.struct(F.lit(c).alias("column_name"), _numeric(c).alias("v")) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("e"), "_n").select("e.*", "_n")


def duplicate_row_count(wide: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of ``wide`` minus its distinct rows, given ``clean`` = distinct(wide)."""
    tally = wide.select(F.lit(1).alias("w"), F.lit(0).alias("c")).unionByName(
        clean.select(F.lit(0).alias("w"), F.lit(1).alias("c"))
    )
    return tally.agg((F.sum("w") - F.sum("c")).cast("long").alias("duplicate_rows")).select(
        F.coalesce("duplicate_rows", F.lit(0).cast("long")).alias("duplicate_rows")
    )


def _multiplicity(df: DataFrame, keys: list[str], tag: str) -> DataFrame:
    """Rows and distinct rows of ``df`` for each key."""
    kinds = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return kinds.groupBy(*[F.col(k).alias(f"{tag}_{k}") for k in keys]).agg(
        F.sum("_n").alias(f"{tag}_rows"), F.count(F.lit(1)).alias(f"{tag}_kinds")
    )


def duplicate_rows_of_load(feed: DataFrame, stores: DataFrame, features: DataFrame) -> DataFrame:
    """What :func:`duplicate_row_count` says of the wide table, without joining its rows.

    A key's wide rows are its feed rows times its store listings times its
    indicator rows, and its distinct ones the product of the distinct rows.
    """
    keys = ["store_id", "week_date", "is_holiday"]
    f = _multiplicity(drop_missing_sales(feed), keys, "f")
    s = _multiplicity(stores, ["store_id"], "s")
    x = _multiplicity(features, keys, "x")
    same_week = (
        (F.col("f_store_id") == F.col("x_store_id"))
        & (F.col("f_week_date") == F.col("x_week_date"))
        & F.col("f_is_holiday").eqNullSafe(F.col("x_is_holiday"))
    )
    joined = f.join(s, F.col("f_store_id") == F.col("s_store_id"), "left").join(x, same_week, "left")
    product = lambda what: F.col(f"f_{what}") * F.coalesce(f"s_{what}", F.lit(1)) * F.coalesce(f"x_{what}", F.lit(1))
    return joined.agg(F.coalesce(F.sum(product("rows") - product("kinds")), F.lit(0)).cast("long").alias("duplicate_rows"))


PREVIEW_ORDER = [
    "week_date",
    "store_id",
    "dept_id",
    "loaded_at",
    VALUE,
    "store_type",
    "store_size",
    "fuel_price",
    "markdown1",
    "markdown2",
    "markdown3",
    "markdown4",
    "markdown5",
    "cpi",
    "unemployment",
    "is_holiday",
]


def preview_rows(wide: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in a total, repeatable order (ascending, NULL first)."""
    return wide.orderBy(*[F.asc_nulls_first(c) for c in PREVIEW_ORDER]).limit(n)


# Reference SQL (DuckDB) for the queries above; see tillroll.operators.load.WIDE_CTE.
_W = "WITH " + WIDE_CTE
_DOUBLES = {VALUE, "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "cpi", "unemployment"}
_WIDE_ORDER = [
    "store_id", "dept_id", "week_date", VALUE, "is_holiday", "loaded_at", "store_type", "store_size",
    "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "cpi", "unemployment",
]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"({c} IS NULL)"


LOADED_ROW_COUNT_SQL = _W + "SELECT count(*) AS row_count FROM w"

MISSING_VALUE_COUNTS_SQL = _W + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS missing FROM w\n" for c in _WIDE_ORDER
)

DUPLICATE_ROW_COUNT_SQL = _W + "SELECT (SELECT count(*) FROM w) - (SELECT count(*) FROM c) AS duplicate_rows"

PREVIEW_ROWS_SQL = _W + "SELECT * FROM w ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in PREVIEW_ORDER) + " LIMIT 5"


def _num_sql(c: str) -> str:
    if c == "is_holiday":
        return "CAST(CAST(is_holiday AS INTEGER) AS DOUBLE)"
    if c == "week_date":
        return "CAST(date_diff('day', DATE '1970-01-01', week_date) AS DOUBLE)"
    return f"CAST({c} AS DOUBLE)"


DESCRIBE_NUMERIC_SQL = _W + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count,
       {"CAST(sum(CAST(round(v * 100) AS BIGINT)) AS DOUBLE) / CAST(count(v) * 100 AS DOUBLE)" if c == VALUE else "avg(v)"} AS mean,
       {"CAST(NULL AS DOUBLE)" if c == "week_date" else "stddev_samp(v)"} AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT {_num_sql(c)} AS v FROM w) WHERE v IS NOT NULL AND NOT isnan(v)
"""
    for c in DESCRIBED
)

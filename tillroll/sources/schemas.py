"""Declared schemas of the three inputs and of the wide table."""

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("dept_id", T.LongType()),
        T.StructField("week_date", T.DateType()),
        T.StructField("weekly_sales", T.DoubleType()),
        T.StructField("is_holiday", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("store_size", T.LongType()),
    ]
)

MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]

INDICATORS = ["fuel_price", *MARKDOWNS, "cpi", "unemployment"]

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("week_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in INDICATORS],
        T.StructField("is_holiday", T.BooleanType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA]

WIDE_COLUMNS = FEED_COLUMNS + ["store_type", "store_size"] + INDICATORS

WIDE_SCHEMA = T.StructType(
    list(FEED_SCHEMA)
    + list(STORE_SCHEMA)[1:]
    + [T.StructField(c, T.DoubleType()) for c in INDICATORS]
)

"""Reading inputs: declared schemas are enforced, CSV exports parse or fail."""

import datetime as dt

import pytest
from tillroll.sources.tables import SchemaMismatch, read_feed

HEADER = "store_id,dept_id,week_date,weekly_sales,is_holiday,loaded_at\n"


def write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_feed_with_wrong_types_fails(spark, scratch):
    spark.createDataFrame([(1, "x")], "store_id int, dept_id string").write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatch):
        read_feed(spark, f"{scratch}/bad")

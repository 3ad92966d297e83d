"""Exact, linearly interpolated quantiles without gathering a group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task's memory, which fails once a group (say, all non-holiday rows) is
large.  This operator finds order statistics the way a distributed sort does,
over value counts rather than raw rows:

1. count each distinct (group, value) with a partial aggregate, so a value
   repeated millions of times is one row and never a hot spot;
2. range-partition those counts by (group, value) over many tasks (Spark
   samples the keys to balance the ranges) and record each row's partition;
   this result is materialised with a reliable ``checkpoint()`` into the
   shared checkpoint folder, because the partition numbers are only valid
   for this one partitioning (it also cuts the lineage);
3. within each (partition, group), a running sum of counts in value order
   gives every value the span of ranks it occupies locally; a small table of
   per-partition totals turns those into global ranks;
4. keep the few values whose rank span holds a wanted order statistic.

Quantile p of n values sits at rank p(n-1) counted from 0 and is
interpolated between the values at the floor and ceiling of that rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_present


def value_counts(
    df: DataFrame,
    value: str,
    group_cols: list[str],
    weight: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """How often each group holds each value: group columns, _v, _c and _pid, stored.

    NULL and NaN values are ignored.  ``weight``: column that says how many
    rows each row stands for.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = F.lit(1).cast("long") if weight is None else F.col(weight)
    counts = (
        df.where(is_present(value))
        .select(*group_cols, F.col(value).cast("double").alias("_v"), rows.alias("_c"))
        .groupBy(*group_cols, "_v")
        .agg(F.sum("_c").alias("_c"))
    )
    return (
        counts.repartitionByRange(parts, *group_cols, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    group_cols: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per group: group columns, n, then ``q{i}`` for each of ``probs``.

    NULL and NaN values are ignored; groups without values get no row.
    """
    if group_cols:
        return quantiles_of_counts(value_counts(df, value, group_cols, num_partitions=num_partitions), probs, group_cols)
    counts = value_counts(df.withColumn("_all", F.lit(0)), value, ["_all"], num_partitions=num_partitions)
    return quantiles_of_counts(counts, probs, ["_all"]).drop("_all")


def quantiles_of_counts(ranged: DataFrame, probs: list[float], group_cols: list[str]) -> DataFrame:
    """The quantiles of :func:`exact_quantiles`, from what :func:`value_counts` returns."""
    g = group_cols
    # per (group, partition): values held and where the partition's slice starts
    slices = ranged.groupBy(*g, "_pid").agg(F.sum("_c").alias("_k"))
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns(
        {
            "_off": F.coalesce(F.sum("_k").over(before), F.lit(0)),
            "n": F.sum("_k").over(Window.partitionBy(*g)),
        }
    )
    targets = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("n") - 1)
        targets += [F.floor(pos), F.ceil(pos)]
    slices = slices.withColumn("_want", F.array_distinct(F.array(*targets))).drop("_k")

    local = Window.partitionBy("_pid", *g).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        ranged.withColumn("_before", F.coalesce(F.sum("_c").over(local), F.lit(0)))
        .join(slices, [*g, "_pid"])
        .withColumn("_start", F.col("_off") + F.col("_before"))
        .withColumn("_end", F.col("_start") + F.col("_c"))
    )
    picked = spans.where(
        F.exists("_want", lambda r: (r >= F.col("_start")) & (r < F.col("_end")))
    )
    at = picked.groupBy(*g).agg(
        F.first("n").alias("n"),
        F.collect_list(F.struct("_start", "_end", "_v")).alias("_spans"),
    )

    def value_at(rank):
        hit = F.filter("_spans", lambda s: (s["_start"] <= rank) & (s["_end"] > rank))
        return F.element_at(hit, 1)["_v"]

    outs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = value_at(F.floor(pos)), value_at(F.ceil(pos))
        outs.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(f"q{i}"))
    return at.select(*g, "n", *outs)

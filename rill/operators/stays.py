"""Unbroken runs of one value in each key's history, whatever share of the rows a key has.

The order is cut into slices of time.  Each slice finds its own runs; of these only the
number and the first and last value travel on.  Where the last value of a slice equals the
first of the next, the two runs are one, so a running sum over the slices numbers them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unbroken_runs(rows: DataFrame, key: str, value: str, time: str, ties: Sequence[str], bucket: Column) -> DataFrame:
    """One row for each longest run of equal ``value`` in a key's rows, ordered by ``time`` and ``ties``.

    Returns ``key, run_no, value, begins, ends, rows``, with ``run_no`` from 1.  ``bucket`` must not
    decrease along ``time``.  Nulls are a key and a value like any other.
    """
    base = rows.select(F.struct(key).alias("k"), bucket.alias("slice"), F.struct(value).alias("v"), F.col(time).alias("t"), *(
        F.col(c).alias(f"tie{i}") for i, c in enumerate(ties)))
    order = Window.partitionBy("k", "slice").orderBy("t", *(f"tie{i}" for i in range(len(ties))))
    breaks = base.withColumn("before", F.lag("v").over(order)).withColumn(
        "run", F.sum(F.when(F.col("before").isNull() | (F.col("before") != F.col("v")), 1).otherwise(0)).over(order.rowsBetween(
            Window.unboundedPreceding, 0)))
    runs = breaks.groupBy("k", "slice", "run").agg(
        F.first("v").alias("v"), F.min("t").alias("begins"), F.max("t").alias("ends"), F.count("*").alias("rows"))

    along = Window.partitionBy("k").orderBy("slice")
    slices = runs.groupBy("k", "slice").agg(F.max("run").alias("runs"), F.min_by("v", "run").alias("head"),
                                            F.max_by("v", "run").alias("tail"))
    slices = slices.withColumn("joined", F.coalesce((F.col("head") == F.lag("tail").over(along)).cast("int"), F.lit(0)))
    earlier = F.sum(F.col("runs") - F.col("joined")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    offsets = slices.select("k", "slice", (F.coalesce(earlier, F.lit(0)) - F.col("joined")).alias("offset"))
    return runs.join(offsets, ["k", "slice"]).groupBy("k", (F.col("offset") + F.col("run")).alias("run_no")).agg(
        F.first("v").alias("v"), F.min("begins").alias("begins"), F.max("ends").alias("ends"),
        F.sum("rows").alias("rows")).select(f"k.{key}", "run_no", f"v.{value}", "begins", "ends", "rows")

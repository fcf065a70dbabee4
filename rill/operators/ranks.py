"""Exact order statistics of an integer column, however many rows a group has.

Equal values are counted before anything moves.  A running sum over the counts, in ranges
of values, gives each value its rank, and the wanted ranks are picked from there.  A range
holds at most ``RANGE`` different values, so no task depends on the size of a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators.running import running_aggregates

#: Different values in one range.
RANGE = 1_000_000


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int],
                      count: str = "rows", largest: str = "largest") -> DataFrame:
    """For each group the number of values, the largest one, and the named percentiles.

    A percentile is the smallest value that at least so many percent of the group's values
    do not exceed, so it always occurs.  ``value`` is a BIGINT column; its nulls are left
    out, and a group without values gives no row.  Null keys form groups.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("key"), F.col(value).alias("value")).agg(
        F.count("*").alias("n"))
    ranked = running_aggregates(counts, [("upto", "sum", "n", True)], ["key"], ["value"], F.floor(F.col("value") / RANGE))
    totals = counts.groupBy("key").agg(F.sum("n").alias("total"))
    picked = [F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("value"))).alias(name)
              for name, percent in percents.items()]
    return ranked.join(totals, "key").groupBy("key").agg(
        F.max("total").alias(count), *picked, F.max("value").alias(largest)).select("key.*", count, *percents, largest)

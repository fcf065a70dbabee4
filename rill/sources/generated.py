"""Generated rows: a rows-per-second source with a bounded random integer.

The integer is a hash of the row's sequence number, so a replay of the same
sequence numbers gives the same values (task retries and restarts agree).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_ints(seq: str, low: int, high: int, seed: int = 42) -> F.Column:
    """An integer in ``[low, high]`` derived from column ``seq`` by hashing."""
    return (F.pmod(F.xxhash64(F.col(seq), F.lit(seed)), F.lit(high - low + 1)) + F.lit(low)).cast("int")


def rate_rows(spark: SparkSession, rows_per_second: int, low: int, high: int,
              field: str = "userid", stream: bool = True, rows: int | None = None) -> DataFrame:
    """``(field INT, proc_time TIMESTAMP)`` rows: a stream at ``rows_per_second``,
    or ``rows`` rows in batch (``proc_time`` then spaced by the rate)."""
    if stream:
        src = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
        return src.select(random_ints("value", low, high).alias(field), F.col("timestamp").alias("proc_time"))
    src = spark.range(rows or rows_per_second)
    start = F.current_timestamp()
    return src.select(random_ints("id", low, high).alias(field),
                      (start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                  (F.col("id") / F.lit(rows_per_second)).cast("decimal(18,6)")))
                      .alias("proc_time"))

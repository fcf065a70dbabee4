"""Rolling count over the last N rows of a key (``ROWS BETWEEN N-1 PRECEDING``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.running import choose_bucket_width, running_aggregates


def rolling_key_count(df: DataFrame, key: str, order_by: Sequence[str | Column],
                      time_col: str, rows: int = 3, out: str = "rolling_count",
                      bucket_ms: int | None = None) -> DataFrame:
    """``count(key) OVER (PARTITION BY key ORDER BY ... ROWS BETWEEN n-1 PRECEDING
    AND CURRENT ROW)`` for every row.

    Within a partition by the counted column every value is equal, so the
    count is ``min(position, n)`` for a non-NULL key and 0 for the NULL key.
    The position is a running row count computed per ``(key, time bucket)``
    and offset by the earlier buckets, so a hot key is spread over many tasks
    instead of one (see :mod:`rill.operators.running`).  ``time_col`` must be
    the first ``order_by`` column; ``bucket_ms=None`` sizes the buckets from
    the data.
    """
    if bucket_ms is None:
        bucket_ms = choose_bucket_width(df, [key], F.col(time_col), probe_width=3_600_000, min_width=1_000,
                                        max_width=86_400_000)
    bucket = F.floor(F.col(time_col) / F.lit(bucket_ms))
    counted = running_aggregates(
        df.withColumn("_one", F.lit(1)), [("_pos", "count", "_one", True)],
        partition_by=[key], order_by=order_by, bucket=bucket, frame="rows")
    value = F.when(F.col(key).isNull(), F.lit(0)).otherwise(
        F.least(F.col("_pos"), F.lit(rows))).cast("bigint")
    return counted.withColumn(out, value).drop("_pos", "_one")

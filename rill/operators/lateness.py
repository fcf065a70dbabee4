"""Rows that arrive behind a bounded-out-of-orderness watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.time import epoch_us_of
from rill.operators.running import choose_bucket_width, running_aggregates


def late_rows(df: DataFrame, event_ms: str, arrival: str, delay_ms: int,
              bucket_seconds: int | None = None) -> DataFrame:
    """Rows whose event time is behind the watermark when they arrive.

    The watermark seen by a row is the largest event time among rows that
    arrived strictly earlier, minus ``delay_ms``; NULL before any row.  Adds
    ``watermark_ms`` and ``lateness_ms`` and keeps only late rows.

    The prefix maximum over arrival order is computed per arrival-time bucket
    and offset by the maximum of all earlier buckets, so no single task sees
    the whole stream (see :mod:`rill.operators.running`).  ``bucket_seconds=None``
    sizes the buckets from the data.
    """
    us = epoch_us_of(F.col(arrival))
    with_us = df.withColumn("_arr_us", us)
    width = choose_bucket_width(df, [], us) if bucket_seconds is None else bucket_seconds * 1_000_000
    bucket = F.floor(F.col("_arr_us") / F.lit(width))
    run = running_aggregates(with_us, [("_maxprev", "max", event_ms, False)],
                             partition_by=[], order_by=["_arr_us"], bucket=bucket, frame="range")
    wm = (F.col("_maxprev") - F.lit(delay_ms)).cast("bigint")
    return (run.withColumn("watermark_ms", wm)
            .where(F.col(event_ms) < F.col("watermark_ms"))
            .withColumn("lateness_ms", F.col("watermark_ms") - F.col(event_ms))
            .drop("_maxprev", "_arr_us"))

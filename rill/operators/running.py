"""Running (prefix) aggregates that do not put a hot key into one task.

A running aggregate over ``Window.partitionBy(key).orderBy(t)`` sends every
row of a key to one task.  When one key holds a large share of the rows that
task becomes the whole job.  Here the order is cut into buckets that are
monotone in the order (for example ten-minute slices of the event time):

1. within each ``(key, bucket)`` the aggregate runs as an ordinary window,
   so a hot key is spread over as many tasks as it has buckets;
2. each ``(key, bucket)`` is summarised by one row (map-side combined);
3. a window over the summaries gives, per bucket, the aggregate of all
   earlier buckets of the key.  Its size is keys x buckets, bounded by the
   time span, not by the row count;
4. the two are joined on ``(key, bucket)`` - the large side is already
   partitioned that way by step 1, so only the summaries move.

Results are exact: the combination of a prefix over earlier buckets and a
running value within the bucket is the running value over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_PREFIX = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, prev: Column, cur: Column) -> Column:
    if kind == "count":
        return F.coalesce(prev, F.lit(0)) + F.coalesce(cur, F.lit(0))
    if kind == "sum":
        return F.when(prev.isNull() & cur.isNull(), F.lit(None)).otherwise(
            F.coalesce(prev, F.lit(0)) + F.coalesce(cur, F.lit(0)))
    if kind == "max":
        return F.greatest(prev, cur)
    if kind == "min":
        return F.least(prev, cur)
    raise ValueError(kind)


def running_aggregates(df: DataFrame, specs: Sequence[tuple[str, str, str, bool]],
                       partition_by: Sequence[str], order_by: Sequence[Column | str],
                       bucket: Column | None, frame: str = "rows",
                       keep_bucket_keys: bool = False) -> DataFrame:
    """Add running aggregates to every row of ``df``.

    ``specs`` holds ``(out, kind, value, include_current)``: ``kind`` is
    ``sum``, ``count`` (non-NULL values), ``max`` or ``min`` of column
    ``value`` over the rows of the same partition that come before the row
    in ``order_by`` (and the row itself when ``include_current``).

    ``frame="rows"`` counts rows one by one (the order should be total, or
    tied rows interchangeable).  ``frame="range"`` treats rows with an equal
    order value as simultaneous: "before" means a strictly smaller value.  It
    takes one numeric ``order_by`` column.

    ``bucket`` must never decrease along ``order_by`` within a partition.
    NULL partition values form their own partition.

    With ``keep_bucket_keys`` the output keeps the ``_rk`` / ``_rb`` key
    columns; passing that output back in with ``bucket=None`` reuses them, so
    a second running pass needs no new shuffle of the rows.
    """
    if bucket is None:
        base = df
    else:
        key = F.struct(*[F.col(c) for c in partition_by]) if partition_by else F.lit(0)
        base = df.withColumn("_rk", key).withColumn("_rb", bucket)

    within = Window.partitionBy("_rk", "_rb").orderBy(*order_by)
    cols = []
    for i, (_, kind, value, incl) in enumerate(specs):
        end = 0 if incl else -1
        w = (within.rowsBetween(Window.unboundedPreceding, end) if frame == "rows"
             else within.rangeBetween(Window.unboundedPreceding, end))
        cols.append(_AGG[kind](F.col(value)).over(w).alias(f"_in{i}"))
    d = base.select("*", *cols)

    summary_cols = {}
    for i, (_, kind, value, _) in enumerate(specs):
        summary_cols.setdefault((kind, value), f"_s{len(summary_cols)}")
    summary = base.groupBy("_rk", "_rb").agg(
        *[_AGG[kind](F.col(value)).alias(name) for (kind, value), name in summary_cols.items()])
    earlier = Window.partitionBy("_rk").orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        "_rk", "_rb",
        *[_PREFIX[kind](F.col(name)).over(earlier).alias(f"_p{name}")
          for (kind, _), name in summary_cols.items()])

    joined = d.join(prefix, ["_rk", "_rb"], "inner")
    out = [_combine(kind, F.col(f"_p{summary_cols[(kind, value)]}"), F.col(f"_in{i}")).alias(name)
           for i, (name, kind, value, _) in enumerate(specs)]
    keep = [c for c in df.columns if c not in ("_rk", "_rb")]
    if keep_bucket_keys:
        keep += ["_rk", "_rb"]
    return joined.select(*keep, *out)


def choose_bucket_width(df: DataFrame, partition_by: Sequence[str], time_value: Column,
                        target_rows: int = 4_000_000, probe_width: int = 3_600_000_000,
                        min_width: int = 1_000_000, max_width: int = 86_400_000_000) -> int:
    """A bucket width (in the unit of ``time_value``, microseconds by default) that
    keeps the busiest ``(key, bucket)`` near ``target_rows`` rows.

    Counts rows per key and ``probe_width`` slice (one partial aggregate, a
    single number returned to the driver) and scales the probe width by
    ``target_rows / busiest slice``, assuming rows spread evenly inside a
    slice.  The result lies in ``[min_width, max_width]``.
    """
    key = [F.col(c) for c in partition_by]
    busiest = (df.groupBy(*key, F.floor(time_value / F.lit(probe_width)).alias("_s"))
               .agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0])
    if not busiest:
        return max_width
    width = int(probe_width * target_rows / busiest)
    return max(min_width, min(max_width, width))

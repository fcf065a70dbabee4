"""Add-and-withdraw changelogs of a running aggregate.

A continuously updated result (a running count or sum per key) is published
as a stream of changes.  For each key, in the order of its input rows:

* the key's first row emits an add of the result (change 1);
* a row that changes the result emits a withdrawal of the old value and an
  add of the new one, both numbered with the next change number;
* a row that leaves the result unchanged emits nothing.

Folding the changelog (the last add per key) gives the batch aggregate.  The
running values come from :mod:`rill.operators.running`, so a hot key is cut
into time buckets rather than sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.running import running_aggregates


def retract_changelog(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column],
                      bucket: Column, kind: str, value: str, out: str,
                      change_col: str = "change_no", add_col: str = "is_add") -> DataFrame:
    """Changelog of ``kind`` (``count`` of non-NULL or ``sum``) of ``value``.

    Returns ``partition_by`` columns, ``change_col`` (BIGINT), ``add_col``
    (BOOLEAN) and ``out``.  ``bucket`` must not decrease along ``order_by``.
    """
    run = running_aggregates(
        df.withColumn("_one", F.lit(1)),
        [("_cur", kind, value, True), ("_prev", kind, value, False), ("_seen", "count", "_one", False)],
        partition_by=partition_by, order_by=order_by, bucket=bucket, frame="rows",
        keep_bucket_keys=True)
    first = F.col("_seen") == 0
    changed = (~first) & ~F.col("_cur").eqNullSafe(F.col("_prev"))
    run = run.withColumn("_chg", F.when(changed, F.lit(1)).otherwise(F.lit(0)))
    # Rows that tie in ``order_by`` keep the places that their running values came from.
    numbered = running_aggregates(run, [("_nchg", "sum", "_chg", True)],
                                  partition_by=partition_by, order_by=[*order_by, "_seen"], bucket=None,
                                  frame="rows")
    change_no = (F.lit(1) + F.col("_nchg")).cast("bigint")
    add = F.struct(change_no.alias("change_no"), F.lit(True).alias("is_add"), F.col("_cur").alias("v"))
    withdraw = F.struct(change_no.alias("change_no"), F.lit(False).alias("is_add"),
                        F.col("_prev").alias("v"))
    events = F.when(first, F.array(add)).otherwise(F.array(withdraw, add))
    return (numbered.where(first | changed)
            .select(*partition_by, F.inline(events))
            .select(*partition_by, F.col("change_no").alias(change_col),
                    F.col("is_add").alias(add_col), F.col("v").alias(out)))

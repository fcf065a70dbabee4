"""Versioned tables: snapshots as of a time and as-of joins.

A versioned table is a history of rows: each row is a new version of its
key, valid from its version time until the next version.  Ties at one time
are broken by a sequence column (the greatest wins).

``as_of_join`` matches each probe row to the version of its key in force at
the probe's time (the latest version time at or before it).  It is built from
a union and a carried-forward "last version seen", not from a range join, so
no probe is ever paired with more than one version.  To keep few, hot keys
(for example a handful of currencies) from landing in a few tasks, the time
axis is cut into buckets: every ``(key, bucket)`` is its own window
partition, seeded with the last version of the earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LONG_MIN = -(2 ** 63)


def snapshot_as_of(versions: DataFrame, key: str, time_col: str, seq_col: str,
                   as_of: Column, payload: Sequence[str]) -> DataFrame:
    """The version of every key in force at ``as_of``.

    Keys whose versions all come later give no row.  The chosen version's
    payload is returned as it is (a NULL field is not filled from an older
    version).  One partial aggregate per task, then one row per key.
    """
    latest = F.max(F.struct(F.col(time_col).alias("t"), F.col(seq_col).alias("s"),
                            *[F.col(c).alias(c) for c in payload])).alias("_v")
    return (versions.where(F.col(time_col) <= as_of).groupBy(key).agg(latest)
            .select(key, F.col("_v.s").alias(seq_col), *[F.col(f"_v.{c}").alias(c) for c in payload],
                    F.col("_v.t").alias(time_col)))


def as_of_join(probes: DataFrame, versions: DataFrame, probe_key: Column, probe_time_us: Column,
               version_key: Column, version_time_us: Column, version_seq: Column,
               version_payload: Sequence[str], bucket_us: int = 900 * 1_000_000,
               keep_unmatched: bool = False) -> DataFrame:
    """As-of join: every probe row with the version in force at its time.

    ``probe_time_us`` / ``version_time_us`` are epoch microseconds.  A probe
    matches the version of an equal key with the latest time at or before the
    probe time, ties to the greatest ``version_seq``.  A NULL key, an unknown
    key, a NULL time, or a probe earlier than every version of its key gives no
    row, or one with a NULL payload when ``keep_unmatched``.
    Returns every probe column plus ``version_payload``.
    """
    pcols = probes.columns
    usable = F.lit(keep_unmatched) | (F.col("_k").isNotNull() & F.col("_t").isNotNull())
    p = (probes.select(probe_key.alias("_k"), probe_time_us.alias("_t"), F.struct(*pcols).alias("_p"))
         .where(usable)
         .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us))))
    v = (versions.select(version_key.alias("_k"), version_time_us.alias("_t"),
                         F.struct(version_seq.alias("_seq"),
                                  *[F.col(c) for c in version_payload]).alias("_v"))
         .where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
         .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us))))

    # Last version of each bucket, and for each probed bucket the last version
    # of all earlier buckets (a window over keys x buckets, not over rows).
    bucket_last = v.groupBy("_k", "_b").agg(
        F.max(F.struct(F.col("_t").alias("t"), F.col("_v._seq").alias("seq"),
                       F.col("_v").alias("v"))).alias("_last"))
    probed = p.select("_k", "_b").distinct()
    marks = (probed.select("_k", "_b", F.lit(0).alias("_src"), F.lit(None).cast(bucket_last.schema["_last"].dataType).alias("_last"))
             .unionByName(bucket_last.select("_k", "_b", F.lit(1).alias("_src"), "_last")))
    earlier = Window.partitionBy("_k").orderBy("_b", "_src").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (marks.withColumn("_seed", F.last("_last", ignorenulls=True).over(earlier))
             .where((F.col("_src") == 0) & F.col("_seed").isNotNull())
             .select("_k", "_b", F.lit(_LONG_MIN).cast("long").alias("_t"), F.lit(0).alias("_ord"),
                     F.col("_seed.v").alias("_v"), F.lit(None).cast(p.schema["_p"].dataType).alias("_p")))

    tagged = (p.select("_k", "_b", "_t", F.lit(1).alias("_ord"),
                       F.lit(None).cast(v.schema["_v"].dataType).alias("_v"), "_p")
              .unionByName(v.select("_k", "_b", "_t", F.lit(0).alias("_ord"), "_v",
                                    F.lit(None).cast(p.schema["_p"].dataType).alias("_p")))
              .unionByName(seeds))
    within = (Window.partitionBy("_k", "_b").orderBy("_t", "_ord", F.col("_v._seq"))
              .rowsBetween(Window.unboundedPreceding, 0))
    matched = (tagged.withColumn("_cur", F.last("_v", ignorenulls=True).over(within))
               .where((F.col("_ord") == 1) & (F.lit(keep_unmatched) | F.col("_cur").isNotNull())))
    return matched.select(*[F.col(f"_p.{c}").alias(c) for c in pcols],
                          *[F.col(f"_cur.{c}").alias(c) for c in version_payload])

"""Stream operators that need their rows in event-time order: rolling counts and as-of joins.

Rows wait in Spark's state store until the watermark has reached them.  Each micro-batch
then hands the released rows to the batch operator, together with what earlier batches
left behind: a count or the last version for each key.  A busy key is split over tasks
as in the batch operator, and a result is final once published.

Results are stored under the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.rolling import rolling_key_count
from rill.operators.temporal import as_of_join
from rill.streaming.keyed import KeyedTable


def in_time_order(streams: Sequence[DataFrame], time: str, unit_us: int, delay: str) -> DataFrame:
    """The rows of all streams, each in the first micro-batch whose watermark has reached it.

    The streams have equal columns, of types that can be grouped; ``time`` is a BIGINT in
    units of ``unit_us`` microseconds.  The watermark stays ``delay`` behind the slowest
    stream.  Rows without a time, or not after the watermark when they arrive, are dropped.
    Start the query with state on disk (:func:`rill.streaming.state.state_on_disk`).

    The state holds each different row once, with the number of its copies, so no task
    ever has more than single rows of it in memory.
    """
    waiting = None
    for rows in streams:
        part = rows.where(F.col(time).isNotNull()).withColumn(
            "_event_time", F.timestamp_micros(F.col(time) * F.lit(unit_us))).withWatermark("_event_time", delay)
        waiting = part if waiting is None else waiting.union(part)
    columns = streams[0].columns
    released = waiting.groupBy("_event_time", *columns).agg(F.count("*").cast("int").alias("_copies"))
    return released.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")).drop("_copy")


class StreamRollingCount:
    """``foreachBatch`` target: each row with the number of rows among its key's last ``rows``.

    Takes rows that :func:`in_time_order` has released.  They count in ``order_by`` order,
    which starts with ``time`` (epoch ms).  A null key counts 0.  Results are stored under
    ``path``, the keys' counts under ``state``.
    """

    def __init__(self, path: str, state: str, key: str, time: str, order_by: Sequence[str], rows: int = 3,
                 out: str = "rolling_count"):
        self.path, self.key, self.time, self.order_by = path.rstrip("/"), key, time, list(order_by)
        self.rows, self.out = rows, out
        self.counts = KeyedTable(f"{state}/counts", [key])

    def write_batch(self, ready: DataFrame, batch_id: int) -> None:
        """Publish the rows that this micro-batch releases."""
        counted = rolling_key_count(ready, self.key, self.order_by, self.time, self.rows, self.out)
        totals = ready.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.count("*").alias("_seen"))
        known = self.counts.read(ready.sparkSession, before=batch_id)
        if known is not None:
            before = known.withColumnRenamed("_seen", "_before")
            sum_of = F.coalesce("_before", F.lit(0))
            counted = counted.join(before, self.key, "left").withColumn(
                self.out, F.least(F.col(self.out) + sum_of, F.lit(self.rows)).cast("bigint"))
            totals = totals.join(before, self.key, "left").select(self.key, (F.col("_seen") + sum_of).alias("_seen"))
        counted.select(*ready.columns, self.out).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        self.counts.write_batch(totals, batch_id)


class StreamAsOfJoin:
    """``foreachBatch`` target: each probe with the version of its key in force at its time.

    Takes the rows of :func:`tagged` that :func:`in_time_order` has released, so the versions
    up to a probe's time have been read; ties go to the greatest ``seq``.  Probes without an
    earlier version give no row.  ``extra`` columns are computed from the joined rows.
    """

    def __init__(self, path: str, state: str, seq: str, extra: Sequence[Column] = ()):
        self.path, self.seq, self.extra = path.rstrip("/"), seq, list(extra)
        self.versions = KeyedTable(f"{state}/versions", ["_key"])

    @staticmethod
    def tagged(probes: DataFrame, probe_key: str, probe_time_us: str,
               versions: DataFrame, version_key: str, version_time_us: str) -> list[DataFrame]:
        """Both inputs with the same columns: ``_key``, ``_time``, and either ``probe`` or ``version``."""
        def kind(rows: DataFrame, time: str) -> Column:
            return F.struct(*(c for c in rows.columns if c != time))

        probe, version = kind(probes, probe_time_us), kind(versions, version_time_us)
        none = {name: F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType).alias(name)
                for name, rows, row in (("probe", probes, probe), ("version", versions, version))}
        return [probes.select(F.col(probe_key).alias("_key"), F.col(probe_time_us).alias("_time"), probe.alias("probe"), none["version"]),
                versions.select(F.col(version_key).alias("_key"), F.col(version_time_us).alias("_time"), none["probe"], version.alias("version"))]

    def write_batch(self, ready: DataFrame, batch_id: int) -> None:
        """Publish the probes that this micro-batch releases."""
        fresh = ready.where("version is not null and _key is not null").select("_key", "_time", "version")
        known = self.versions.read(ready.sparkSession, before=batch_id)
        versions = (fresh if known is None else fresh.unionByName(known)).select("_key", "_time", "version.*")
        payload = ready.select("version.*").columns
        matched = as_of_join(ready.where("probe is not null").select("_key", "_time", "probe"), versions,
                             F.col("_key"), F.col("_time"), F.col("_key"), F.col("_time"), F.col(self.seq), payload)
        matched.select("probe.*", *payload).select("*", *self.extra).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}")
        order = F.struct("_time", f"version.{self.seq}")
        last = F.max_by(F.struct("_time", "version"), order).alias("last")
        self.versions.write_batch(fresh.groupBy("_key").agg(last).select("_key", "last.*"), batch_id)

"""Add-and-withdraw changelogs of a running aggregate, kept over the batches of a stream.

Each micro-batch goes through the batch changelog.  A key that was seen before
starts with one row that carries its total, so the batch continues where the last
one ended; its change numbers are moved on by those already published.  Changes and
new totals are stored under the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators.changelog import retract_changelog
from rill.streaming.keyed import KeyedTable


class StreamChangelog:
    """``foreachBatch`` target for the changelog of ``kind`` (``count`` or ``sum``) of ``value`` by ``keys``.

    Within a batch, rows apply in ``order_by`` order.  ``bucket`` is a BIGINT that
    does not decrease along it and cuts a busy key's rows into pieces.
    """

    def __init__(self, path: str, keys: Sequence[str], order_by: Sequence[str], bucket: Column, value: str,
                 kind: str, out: str):
        self.path, self.keys, self.order_by, self.bucket = path.rstrip("/"), list(keys), list(order_by), bucket
        self.value, self.kind, self.out = value, kind, out
        self.totals = KeyedTable(f"{self.path}/totals", keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Publish the changes that a micro-batch makes."""
        spark = batch.sparkSession
        step = F.col(self.value).isNotNull() if self.kind == "count" else F.col(self.value)
        rows = batch.select(*self.keys, *self.order_by, self.bucket.alias("_bucket"),
                            step.cast("bigint").alias("_step"), F.lit(1).alias("_turn"))
        totals = self.totals.read(spark, before=batch_id)
        known = None
        if totals is not None:
            known = totals.select(*(F.col(k).alias(f"_{k}") for k in self.keys), F.col("change_no").alias("_published"),
                                  F.col(self.out).alias("_total"))
            own = rows.select(*self.keys).distinct()
            carried = own.join(known, self._same_key()).select(
                *self.keys, F.lit(-(1 << 62)).alias("_bucket"), F.col("_total").alias("_step"), F.lit(0).alias("_turn"))
            rows = rows.unionByName(carried, allowMissingColumns=True)
        changes = retract_changelog(rows, self.keys, ["_turn", *self.order_by], F.col("_bucket"), "sum", "_step", self.out)
        if known is not None:
            # Change 1 of a known key only repeats the total it starts from.
            changes = changes.join(known, self._same_key(), "left").where("_published is null or change_no > 1").select(
                *self.keys, (F.col("change_no") + F.coalesce(F.col("_published") - 1, F.lit(0))).alias("change_no"),
                "is_add", self.out)
        folder = f"{self.path}/changes/batch_id={batch_id}"
        changes.write.mode("overwrite").parquet(folder)
        last = F.max_by(F.struct("change_no", self.out), "change_no").alias("last")
        self.totals.write_batch(spark.read.schema(changes.schema).parquet(folder).where("is_add").groupBy(
            *self.keys).agg(last).select(*self.keys, "last.*"), batch_id)

    def _same_key(self) -> Column:
        same = F.lit(True)
        for key in self.keys:
            same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
        return same


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All changes that a :class:`StreamChangelog` at ``path`` has published."""
    return spark.read.parquet(f"{path}/changes").drop("batch_id")

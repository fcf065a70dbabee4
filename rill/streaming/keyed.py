"""A keyed table kept current by a streaming aggregate, stored as files.

Each micro-batch holds the new absolute value of every key that changed.  The
batch is written to its own folder named by the batch id (overwriting it if the
batch is replayed after a failure), and the table is read as the value from the
highest batch id per key.  Replaying a batch therefore leaves the table unchanged.

Batches are kept in spans.  The first batch of a span also stores the whole table
as it was before, so a read touches one span however long the stream has run.

For a database target, :func:`rill.sinks.jdbc.upsert_jdbc` does the same
per batch with a staging table and one ``MERGE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches in one span.
SPAN = 50


class KeyedTable:
    """Upsert target keyed by ``keys``; values are the other columns of each batch."""

    def __init__(self, path: str, keys: Sequence[str], span: int = SPAN):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.span = span

    def _spans(self, spark: SparkSession) -> list[int]:
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            return []
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return sorted(int(name[5:]) for name in names if name.startswith("span="))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store the batch's absolute values under its id."""
        folder = f"{self.path}/span={batch_id // self.span}"
        if batch_id % self.span == 0:
            earlier = self.read(batch.sparkSession, before=batch_id)
            if earlier is not None:
                earlier.write.mode("overwrite").parquet(f"{folder}/batch_id=-1")
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The current table, or as it was before a batch: per key, the row of the latest batch that held it.

        None when no batch has been written.
        """
        spans = [s for s in self._spans(spark) if before is None or s * self.span < before]
        if not spans:
            return None
        log = spark.read.parquet(f"{self.path}/span={spans[-1]}")
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        values = [c for c in log.columns if c not in (*self.keys, "batch_id")]
        latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        return log.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

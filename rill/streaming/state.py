"""State of streaming queries on disk, and the folders between chained queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so it may outgrow the executors' memory.

    A query takes the setting when it starts; the session's own value is put back afterwards.
    """
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def computed_once(write_batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write_batch`` on a kept micro-batch, so that its several jobs do not each update the state anew.

    A job of its own fills the store first.  Stages that start together and find a part
    missing would otherwise each compute it, on different executors.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.count()
            write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that one query will fill and the next one watches; returns ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def pack(rows: pd.DataFrame) -> bytes:
    """Rows as one Arrow stream, which a state variable stores much faster than lists of values."""
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pd.DataFrame:
    """The rows that :func:`pack` stored."""
    return pa.ipc.open_stream(packed).read_pandas()

"""Steps that the text operators share: reading documents, storing interim tables, Arrow helpers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.session import work_dir
from rill.sources.tables import load

#: The six ASCII white-space characters that separate words (``bytes.split`` uses the same set).
WHITE_SPACE = " \t\n\r\x0b\x0c"
#: Text bytes that a function over texts gets at once, about; a longer text comes alone.
SLICE_BYTES = 2 << 20
#: Spark's setting that removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The stored ``documents`` table with the named columns."""
    return load(spark, folder, "documents").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.  What Spark
    shuffled to compute ``df`` leaves the disks once the table is written.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def hashed_sample(rows: DataFrame, order: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest values of the hash column ``order``.

    A count gives the hash below which about so many rows lie.  Only those are sorted, so
    what tasks pass on does not grow with the table or its partitions.
    """
    share = min(1.0, (most + 5 * most ** 0.5) / max(1, rows.count()))
    low = rows.where(F.col(order) <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63)))
    return low.orderBy(order, *(c for c in rows.columns if c != order)).limit(most)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer vocabulary; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, a null as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces with about ``SLICE_BYTES`` of text in ``column``, none of them empty."""
    for batch in batches:
        texts = batch.column(column)
        if batch.num_rows and (pa.types.is_string(texts.type) or pa.types.is_binary(texts.type)):
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            piece = (np.cumsum(sizes) - sizes) // SLICE_BYTES
            starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                yield batch.slice(start, end - start)
        elif batch.num_rows:
            yield batch


def map_texts(df: DataFrame, key: str, text: str, schema: str,
              function: Callable[[pa.Array], dict[str, object]]) -> DataFrame:
    """Apply ``function`` to slices of the text column; returns ``key`` and the new columns.

    Only the two named columns travel to Python, so other columns of ``df`` may
    have any name.  ``schema`` declares the columns that ``function`` returns.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            made = function(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(v if isinstance(v, pa.Array) else pa.array(v) for v in made.values())],
                names=[key, *made])

    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, {schema}")

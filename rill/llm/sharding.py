"""Cut a table into contiguous shards of nearly equal bytes, with DataFrame functions only.

Rows are dealt to tasks by ranges of their order.  Each range's total and row count
give the bytes and rows before it, a running sum inside the range gives the rest, and
so every row learns its global offset without a sort of the whole table in one task.
A shard takes the rows whose middle lies in its equal part of all bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.corpus import documents, stored


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its line end; a null text has only the line end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def assign_shards(rows: DataFrame, order_by: Sequence[str], size: str = "size", shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    Shards follow ``order_by``, nulls first, and differ from an equal part of all bytes
    by less than the largest row.  ``size`` is a positive BIGINT column.  Rows that tie
    are ordered by a hash of the whole row, so reruns agree; rows equal in all columns
    are interchangeable.  All columns of ``rows`` are moved, so select few of them; its
    own ``shard`` and ``slot``, if any, are replaced.
    """
    order = [*(F.col(f"row.`{c}`").asc_nulls_first() for c in order_by), F.col("tie")]
    dealt = rows.select(F.struct(*rows.columns).alias("row"), F.xxhash64(*rows.columns).alias("tie"),
                        F.col(size).alias("size")).repartitionByRange(*order)
    dealt = stored(dealt.withColumn("range", F.spark_partition_id()), "shard-ranges")

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    totals = dealt.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = totals.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.select("row", "range", "size", F.sum("size").over(within).alias("end"),
                          F.count("*").over(within).alias("place")).join(before, "range")
    # The offset of the row's middle, doubled to stay a whole number.
    placed = placed.withColumn("middle", 2 * (F.col("bytes_before") + F.col("end")) - F.col("size")).select(
        "row", F.expr(f"cast(middle * {shards} div (2 * all_bytes) as int)").alias("shard"),
        (F.col("rows_before") + F.col("place")).alias("place"))
    starts = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    return placed.join(starts, "shard").select(*kept, "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, order_by: Sequence[str] = ("doc_id",), text: str = "text",
                 shards: int = 16) -> None:
    """Write ``docs`` as Parquet folders ``shard=0`` and so on, each a contiguous range of nearly equal bytes.

    ``path`` must not exist.  Rows carry their ``text_bytes`` and their ``slot``; each file holds a range of them in order.
    """
    sized = docs.withColumn("text_bytes", text_bytes(F.col(text)))
    placed = assign_shards(sized, order_by, "text_bytes", shards)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every stored document, in the order of their ids."""
    sized = documents(spark, folder, "doc_id", "text").select(
        "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(sized, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

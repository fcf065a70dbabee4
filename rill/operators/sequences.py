"""Find keys whose rows hold the same texts in the same order.

Each text is hashed together with its place in the sequence, so the hashes of a sequence
can be added up in any order and by many tasks, and still tell apart swapped texts.
Where two such fingerprints agree, the texts themselves are compared place by place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators.running import running_aggregates

#: Order values in one slice of a long sequence.
SLICE = 1_000_000


def sequence_twins(rows: DataFrame, key: str, order: str, text: str) -> DataFrame:
    """``key, copy_of`` for every key that repeats another one's sequence: the smallest key with equal texts.

    ``order`` is an integer column that sorts a key's rows; its values themselves do not
    count.  Keys without a twin, and the smallest of equal ones, give no row.  Null texts
    are equal to each other.
    """
    base = rows.select(F.col(key).alias("key"), F.col(order).alias("order"), F.struct(F.col(text).alias("text")).alias("text"),
                       F.lit(1).alias("one"))
    placed = running_aggregates(base, [("place", "count", "one", True)], ["key"], ["order"], F.floor(F.col("order") / SLICE))
    placed = placed.select("key", "place", "text")
    prints = placed.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("place", "text")).alias("mixed"),
        F.sum(F.xxhash64("text", "place").cast("decimal(38,0)")).alias("added"))
    first = prints.groupBy("n", "mixed", "added").agg(F.min("key").alias("copy_of"), F.count("*").alias("keys")).where("keys > 1")
    alike = prints.join(first, ["n", "mixed", "added"]).where("key <> copy_of").select("key", "copy_of")
    originals = placed.join(alike.select(F.col("copy_of").alias("key")).distinct(), "key", "left_semi").select(
        F.col("key").alias("copy_of"), "place", F.col("text").alias("original"))
    compared = placed.join(alike, "key").join(originals, ["copy_of", "place"])
    return compared.groupBy("key", "copy_of").agg(F.bool_and(F.col("text") == F.col("original")).alias("same")).where(
        "same").select(F.col("key").alias(key), "copy_of")

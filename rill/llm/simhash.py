"""Near-duplicate detection with SimHash fingerprints that differ in at most two bits.

Fingerprints are cut into five blocks.  Two fingerprints within two bits of each
other agree in at least three blocks, so a join on every choice of three blocks
finds all fingerprints that can have a partner.  Within these, two fingerprints
are within two bits exactly if some value is within one bit of both.  Grouping by
such values gives groups of at most 65 members, however many copies of a document
there are, and one link from each member to the smallest keeps all connections.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.components import connected_components
from rill.llm.corpus import documents, map_texts, stored, utf8

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Widths of the five blocks, lowest bits first.
BLOCKS = (13, 13, 13, 13, 12)


def fingerprint(data: bytes) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 for a text without words."""
    words = data.lower().split()
    if not words:
        return 0
    if len(words) > SHINGLE_WORDS:
        joined = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.concatenate(([0], np.cumsum(sizes)))
        ends = starts[SHINGLE_WORDS:] - 1
        shingles = [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=False)]
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, simhash`` for every row; a null text counts as empty."""

    def run(texts: pa.Array) -> dict[str, object]:
        return {"simhash": pa.array([fingerprint(data) for data in utf8(texts)], pa.int64())}

    return map_texts(docs, key, text, "simhash bigint", run)


def _block_keys(value: Column) -> Column:
    """The ten choices of three blocks, each as its number and the bits of the blocks chosen."""
    starts = [sum(BLOCKS[:i]) for i in range(len(BLOCKS))]
    masks = [((1 << width) - 1) << start for width, start in zip(BLOCKS, starts, strict=True)]
    keys = []
    for number, chosen in enumerate(combinations(masks, 3)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near_links(values: DataFrame) -> DataFrame:
    """Links ``low, high`` that connect all distinct fingerprints within two bits of each other.

    ``values`` has one column ``simhash`` without repeats.
    """
    keyed = values.select("simhash", F.explode(_block_keys(F.col("simhash"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("simhash").alias("a"), F.max("simhash").alias("b")).filter("a <> b")
    candidates = keyed.join(shared.select("key"), "key", "left_semi").select("simhash").distinct()
    one_bit = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    near = F.array(*(F.col("simhash").bitwiseXOR(F.lit(bit)) for bit in [0, *one_bit]))
    groups = candidates.select("simhash", F.explode(near).alias("middle")).groupBy("middle").agg(
        F.collect_list("simhash").alias("members")).filter("size(members) > 1")
    links = groups.select(F.array_min("members").alias("low"), F.explode("members").alias("high"))
    return links.filter((F.col("low") < F.col("high"))
                        & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= 2)).distinct()


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, simhash, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most two bits,
    the row's own included.  Texts without words share fingerprint 0 and are linked
    like any other; repeated rows share their component.  Rows with a null key
    keep a component, which is null if no other row belongs to it.
    """
    marked = stored(fingerprints(docs, key, text), "simhash")
    values = stored(marked.groupBy("simhash").agg(F.min(key).alias("first_key")), "simhash-values")
    reached = connected_components(near_links(values.select("simhash")))
    classes = values.join(reached.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    smallest = classes.groupBy("component").agg(F.min("first_key").alias("component_id"))
    by_value = classes.join(smallest, "component").select("simhash", "component_id")
    return marked.join(by_value, "simhash").select(key, "simhash", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every stored document."""
    found = group_near_duplicates(documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group, all columns unchanged: the one with the smallest key.

    Where several rows share that key, one of them stays.  Rows with a null key stay.
    """
    groups = group_near_duplicates(docs.filter(F.col(key).isNotNull()), key, text)
    dropped = groups.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    rest = docs.join(dropped, key, "left_anti").select(docs.columns)
    repeated = docs.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key)
    if repeated.isEmpty():
        return rest
    single = rest.join(repeated, key, "left_semi").dropDuplicates([key]).select(docs.columns)
    return rest.join(repeated, key, "left_anti").select(docs.columns).union(single)

"""Mix sources to target weights by exact word budgets.

Each document gets a random key from a hash of its id, so the order within a
source is random but the same in every run.  The order is cut into slices by key
range; slice totals give each slice its offset, and a window within each slice
gives the running sum.  No source has to fit into one task.  A source's documents
are taken in that order until the budget is used up, starting again when the
budget is larger than the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.corpus import documents, stored

#: A source gives at most this many times its own words.
MOST_REPEATS = 3
#: Documents in one slice of a source's order, about.
SLICE_ROWS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target, n_docs`` for every source of ``sizes`` (``source, size``).

    Sources in code-point order, null last, take the weights in turn and share all
    words.  A target stops at ``MOST_REPEATS`` times the source's size; what is over
    goes to the other sources by weight.  Filling sources in order of the level at
    which they stop gives the final level in one pass over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    one = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("turn", turn % len(weights)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") + 1).cast("int"))).withColumn(
        "most", MOST_REPEATS * F.col("source_size")).withColumn("stop", F.col("most") / F.col("weight"))
    order = one.orderBy("stop", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(one) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(one) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    # The first source that the level does not fill ends the search: all before it are full.
    filled = weighted.withColumn("place", F.row_number().over(order)).withColumn("level", level).withColumn(
        "final", F.min(F.when(F.col("level") <= F.col("stop"), F.struct("place", "level"))).over(one)["level"])
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("final"), F.col("stop")) * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"), "n_docs")


def take_by_budget(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` (``doc_id, source, size``) with ``source_size, target`` and the words ``taken`` from each row.

    A source's taken words add up to its target, rounded down.  Full rounds take
    every row whole; the last round takes rows in random order and cuts the row at
    the budget's end.  Rows without words give none.  Equal ids in a source follow
    each other, larger rows first.
    """
    targets = targets.withColumnRenamed("source", "target_source")
    keyed = sizes.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "n_docs",
        (F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5).alias("key"))
    slices = F.floor(F.col("key") * F.ceil(F.col("n_docs") / SLICE_ROWS))
    keyed = stored(keyed.withColumn("slice", slices), "mix-keys")
    offset = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    offsets = keyed.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("source_"), F.col("slice").alias("slice_"), offset.alias("offset"))
    order = Window.partitionBy("source", "slice").orderBy("key", "doc_id", F.desc("size")).rowsBetween(
        Window.unboundedPreceding, -1)
    rest = F.floor("target") % F.greatest("source_size", F.lit(1))
    rounds = F.floor(F.floor("target") / F.greatest("source_size", F.lit(1)))
    before = F.coalesce(F.col("earlier"), F.lit(0)) + F.col("offset")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return keyed.withColumn("earlier", F.sum("size").over(order)).join(
        offsets, F.col("source").eqNullSafe(F.col("source_")) & (F.col("slice") == F.col("slice_"))).select(
        "doc_id", "source", "size", "source_size", "target", (rounds * F.col("size") + last).cast("bigint").alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """Words taken from each row of ``docs`` (see :func:`take_by_budget`); a null text has no words."""
    sizes = stored(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                               F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
                   "mix-sizes")
    return take_by_budget(sizes, source_targets(sizes, weights))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all stored documents takes from each of them."""
    return mix(documents(spark, folder, "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns unchanged.

    A document that the budget cuts comes whole, so that no text is broken.  Rows
    that the mix leaves out, and rows without words, do not come.
    """
    taken = mix(docs, weights).filter("taken > 0").groupBy(F.col("doc_id").alias("id_")).agg(
        F.ceil(F.sum("taken") / F.sum("size")).alias("copies_"))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("id_"))).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies_").cast("int"))).alias("copy_")).drop("copy_")

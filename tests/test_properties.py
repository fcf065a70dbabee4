"""Properties that must hold for any input: folding a changelog gives the aggregate,
results do not depend on the number of partitions or on bucket widths."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rill.operators.changelog import retract_changelog
from rill.operators.temporal import as_of_join

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 50),
              st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 60))
def test_folded_sum_changelog_equals_batch_sum(spark, rows, width):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long")
    log = retract_changelog(df, ["k"], ["t", "id"], F.floor(F.col("t") / width), "sum", "v", "total")
    last = {r.k: r.total for r in log.where("is_add").groupBy("k")
            .agg(F.max_by("total", "change_no").alias("total")).collect()}
    want = {r.k: r.total for r in df.groupBy("k").agg(F.sum("v").alias("total")).collect()}
    assert last == want
    adds = log.where("is_add").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("change_no").alias("m"))
    assert all(r.n == r.m for r in adds.collect())


def test_as_of_join_independent_of_partitions(spark):
    probes = spark.range(500).select(F.col("id").alias("pid"), (F.col("id") % 5).cast("string").alias("k"),
                                     (F.col("id") * 7 % 1000).alias("t"))
    versions = spark.range(200).select(F.col("id").alias("seq"), (F.col("id") % 4).cast("string").alias("vk"),
                                       (F.col("id") * 13 % 1000).alias("vt"), (F.col("id") * 3).alias("val"))
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        out = as_of_join(probes, versions, F.col("k"), F.col("t"), F.col("vk"), F.col("vt"), F.col("seq"),
                         ["seq", "val"], bucket_us=100)
        results.append(sorted(tuple(r) for r in out.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] and len(results[0]) > 0

from pyspark.sql import functions as F

from rill.operators.changelog import retract_changelog


def test_count_changelog_numbers_changes_by_key(spark):
    # Made-up loans of a library: reader, title (unknown for one), minute.
    loans = [("kim", "atlas", 0), ("kim", None, 7), ("kim", "novel", 9), ("小林", None, 3), ("小林", "guide", 40), ("kim", "poems", 95)]
    df = spark.createDataFrame(loans, "reader string, title string, minute long")
    out = retract_changelog(df, ["reader"], ["minute"], F.floor(F.col("minute") / 10),
                            kind="count", value="title", out="cnt")
    assert sorted(tuple(r) for r in out.collect()) == sorted([
        ("kim", 1, True, 1), ("kim", 2, False, 1), ("kim", 2, True, 2), ("kim", 3, False, 2), ("kim", 3, True, 3),
        ("小林", 1, True, 0), ("小林", 2, False, 0), ("小林", 2, True, 1)])


def test_sum_changelog_without_keys(spark):
    df = spark.createDataFrame([(10, 40), (20, -15), (30, 0), (40, 5)], "at long, litres long")
    out = retract_changelog(df, [], ["at"], F.col("at"), kind="sum", value="litres", out="level")
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, True, 40), (2, False, 40), (2, True, 25), (3, False, 25), (3, True, 30)]


def test_unchanged_rows_emit_nothing_and_nulls(spark):
    rows = [("k", 1, None), ("k", 2, None), ("k", 3, 0), ("k", 4, 0), ("k", 5, 5), (None, 1, None), (None, 2, 7)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    out = retract_changelog(df, ["k"], ["t"], F.col("t"), kind="sum", value="v", out="total")
    got = sorted(((r.k or ""), r.change_no, r.is_add, r.total) for r in out.collect())
    assert got == sorted([("k", 1, True, None), ("k", 2, False, None), ("k", 2, True, 0),
                          ("k", 3, False, 0), ("k", 3, True, 5),
                          ("", 1, True, None), ("", 2, False, None), ("", 2, True, 7)])


def test_folding_gives_batch_count(spark, sf001):
    from rill.plans.orders import order_count_by_user, order_user_count_changelog
    log = order_user_count_changelog(spark, sf001, bucket_seconds=3600)
    last = (log.where("is_add").groupBy("user_id").agg(F.max_by("cnt", "change_no").alias("cnt")))
    assert {tuple(r) for r in last.collect()} == {tuple(r) for r in order_count_by_user(spark, sf001).collect()}


def test_auto_bucket_width_gives_same_changelog(spark, sf001):
    from rill.plans.orders import euro_amount_changelog
    fixed = sorted(tuple(r) for r in euro_amount_changelog(spark, sf001).collect())
    auto = sorted(tuple(r) for r in euro_amount_changelog(spark, sf001, bucket_seconds=None).collect())
    assert fixed == auto and len(fixed) > 0

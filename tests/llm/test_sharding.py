import random

from rill.llm.sharding import assign_shards, document_shards, write_shards


def _expected(sizes, shards):
    """One pass over all rows in order: a row belongs where its middle lies."""
    total, before, out, seen = sum(sizes), 0, [], {}
    for size in sizes:
        shard = (2 * before + size) * shards // (2 * total)
        out.append((shard, seen.setdefault(shard, 0)))
        seen[shard] += 1
        before += size
    return out


def test_shards_equal_one_pass_over_all_rows(spark):
    random.seed(5)
    sizes = [random.choice([1, 2, 30, 400]) for _ in range(3_000)] + [20_000]
    rows = [(i * 7, s) for i, s in enumerate(sizes)]
    random.shuffle(rows)
    got = assign_shards(spark.createDataFrame(rows, "doc_id bigint, size bigint").repartition(9), ["doc_id"], shards=7)
    assert [(r["shard"], r["slot"]) for r in got.orderBy("doc_id").collect()] == _expected(sizes, 7)


def test_shards_are_even_when_all_rows_tie(spark):
    rows = spark.createDataFrame([(None, 5, str(i % 40)) for i in range(800)], "doc_id bigint, size bigint, extra string")
    counts = {r["shard"]: r["count"] for r in assign_shards(rows, ["doc_id"], shards=4).groupBy("shard").count().collect()}
    assert counts == {0: 200, 1: 200, 2: 200, 3: 200}


def test_stored_documents(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_shards(spark, str(tmp_path)).collect()
    assert len(rows) == 7 and {r["law"] for r in rows} == {"bytes"}
    assert {(r["size"], r["text_crc32"]) for r in rows if r["doc_id"] in (1, 2)} == {(1, 0)}
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_files_hold_every_row(spark, odd_docs, tmp_path):
    write_shards(odd_docs, str(tmp_path / "out"), shards=3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r["doc_id"] for r in back.collect()) == [1, 2, 3, 4, 4, 5, 6]


def test_empty_table_and_clashing_names(spark, odd_docs):
    sized = odd_docs.selectExpr("doc_id", "1L as size")
    assert assign_shards(sized.limit(0), ["doc_id"]).count() == 0
    named = odd_docs.selectExpr("doc_id as tie", "text as row", "'x' as slot", "1L as range", "2L as middle")
    got = assign_shards(named, ["tie"], "middle", shards=2)
    assert got.columns == ["tie", "row", "range", "middle", "shard", "slot"]
    assert sorted((r["tie"], r["shard"]) for r in got.collect()) == [(1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (5, 1), (6, 1)]

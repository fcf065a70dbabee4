import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rill.operators.changelog import retract_changelog
from rill.operators.rolling import rolling_key_count
from rill.plans.locations import ask_service
from rill.plans.rates import convert_orders
from rill.streaming import jobs
from rill.streaming.changelog import StreamChangelog, read_changes
from rill.streaming.keyed import KeyedTable
from rill.streaming.ordered import StreamRollingCount, in_time_order
from rill.streaming.state import computed_once, state_on_disk

NOW = {"availableNow": True}


def _put(folder, name, table: pa.Table, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_user_counts_upsert_across_restarts(spark, tmp_path):
    src, base = str(tmp_path / "orders"), str(tmp_path)
    t0 = dt.datetime(2026, 3, 2)
    schema = pa.schema([("order_id", pa.int64()), ("user_id", pa.int64()), ("product", pa.string()),
                        ("amount", pa.int32()), ("currency", pa.string()), ("rowtime", pa.int64()),
                        ("arrival_time", pa.timestamp("us"))])
    batches = [[(1, 7, "a", 1, "Euro", 0, t0), (2, None, "b", 1, "Euro", 0, t0)],
               [(3, 7, None, 1, "Euro", 0, t0), (3, 7, None, 1, "Euro", 0, t0)],
               [(4, 8, "c", 1, "Euro", 0, t0)]]
    table = KeyedTable(f"{base}/table", ["user_id"])
    for i, rows in enumerate(batches):
        _put(src, f"b{i}.parquet", pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), 1000 + i)
        jobs.wait(jobs.start_user_counts(spark, src, table, f"{base}/ckpt", trigger=NOW))
    assert {tuple(r) for r in table.read(spark).collect()} == {(7, 3), (None, 1), (8, 1)}


@pytest.mark.parametrize("kind", ["sum", "count"])
def test_stream_changelog_equals_batch_changelog(spark, tmp_path, kind):
    big = 2 ** 53 + 1
    rows = [(i, k, v) for i, (k, v) in enumerate(
        [(7, 1), (None, 4), (big, None), (7, 0), (7, 2), (big, 3), (None, 4), (big + 1, None), (7, -3), (7, 3), (big, -3)])]
    schema = pa.schema([("id", pa.int64()), ("k", pa.int64()), ("v", pa.int64())])
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for j in range(0, len(rows), 3):  # a restart after every file
        _put(src, f"p{j}.parquet", pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows[j:j + 3]], schema), 100 + j)
        log = StreamChangelog(out, ["k"], ["id"], F.col("id"), "v", kind, "total")
        jobs.wait(jobs.file_stream(spark, src, "id long, k long, v long").writeStream.foreachBatch(log.write_batch)
                  .option("checkpointLocation", str(tmp_path / "ck")).trigger(**NOW).start())
    batch = spark.createDataFrame(rows, "id long, k long, v long")
    want = sorted((tuple(r) for r in retract_changelog(batch, ["k"], ["id"], F.col("id"), kind, "v", "total")
                   .collect()), key=str)
    assert sorted((tuple(r) for r in read_changes(spark, out).collect()), key=str) == want
    log.write_batch(batch.where("id >= 9"), 3)  # the last batch again, as after a failure
    assert sorted((tuple(r) for r in read_changes(spark, out).collect()), key=str) == want


def test_keyed_table_reads_one_span_and_takes_replays(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], span=3)
    for i in [0, 1, 2, 3, 3, 4, 5, 6, 6]:
        table.write_batch(spark.createDataFrame([(i % 4, i)], "k long, v long"), i)
    assert {tuple(r) for r in table.read(spark).collect()} == {(0, 4), (1, 5), (2, 6), (3, 3)}
    assert all("span=2" in f for f in table.read(spark).inputFiles())


def test_as_of_stream_equals_batch(spark, few_partitions, tmp_path):
    def t(minutes):
        return dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minutes)

    o_schema = pa.schema([("order_id", pa.int64()), ("user_id", pa.int64()), ("product", pa.string()),
                          ("amount", pa.int32()), ("currency", pa.string()), ("rowtime", pa.int64()),
                          ("arrival_time", pa.timestamp("us"))])
    r_schema = pa.schema([("rate_id", pa.int64()), ("r_currency", pa.string()), ("r_rate", pa.int64()),
                          ("rate_time", pa.timestamp("us"))])
    orders = [[(1, 1, "x", 2, "Euro", 0, t(1)), (2, 1, "x", 3, "Yen", 0, t(2)), (3, 1, "x", 2, "Euro", 0, t(-5))],
              [(4, 1, "x", 2, "Euro", 0, t(12)), (5, 1, "x", None, "Euro", 0, t(15)), (6, 1, "x", 2, "Won", 0, t(16))],
              [(7, 1, "x", 2, "Euro", 0, t(30)), (8, 1, "x", 2, "Yen", 0, t(31))],
              # Made-up closing rows far in the future that release every real row.
              [(-1, None, None, None, "~end", 0, t(10**6))], [(-2, None, None, None, "~end", 0, t(10**6))]]
    rates = [[(10, "Euro", 100, t(0)), (11, "Yen", 5, t(0)), (12, "Euro", 101, t(1))],
             [(13, "Euro", None, t(10)), (14, "Euro", 103, t(10)), (15, "Yen", 6, t(14))],
             [(16, "Euro", 104, t(29)), (17, "Yen", 7, t(40))],
             [(-1, "~end-r", None, t(10**6))], [(-2, "~end-r", None, t(10**6))]]
    base = str(tmp_path)
    for i, (o, r) in enumerate(zip(orders, rates)):
        _put(f"{base}/o", f"o{i}.parquet", pa.Table.from_pylist([dict(zip(o_schema.names, x)) for x in o], o_schema), 100 + i)
        _put(f"{base}/r", f"r{i}.parquet", pa.Table.from_pylist([dict(zip(r_schema.names, x)) for x in r], r_schema), 100 + i)
        jobs.wait(jobs.start_conversion(spark, f"{base}/o", f"{base}/r", f"{base}/out", f"{base}/ck", trigger=NOW))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/out").select(
        "order_id", "rate_id", "r_rate", "converted").collect())
    o_df = spark.read.parquet(f"{base}/o").where("order_id > 0")
    r_df = spark.read.parquet(f"{base}/r").where("rate_id > 0")
    want = sorted(tuple(r) for r in convert_orders(o_df, r_df, "arrival").select(
        "order_id", "rate_id", "r_rate", "converted").collect())
    assert got == want
    assert (1, 12, 101, 202) in got and (4, 14, 103, 206) in got and all(r[0] != 3 for r in got)


def test_rolling_stream_equals_batch_for_in_order_input(spark, few_partitions, tmp_path):
    keys = ["a", "b", None, "a", "a", "B", "a", None, "b", "a"]
    rows = [("f", i + 1, k, 1_000_000 + 20_000 * i) for i, k in enumerate(keys)]
    late = ("late", 1, "a", 1_000_000)
    # A made-up closing row far in the future releases every real row.
    parts = [rows[:4], rows[4:7] + [late], rows[7:], [("end", 1, "end", 10 ** 12)]]
    schema = "file_name string, line_no int, a string, rowtime long"
    order = ["rowtime", "file_name", "line_no"]
    for i, part in enumerate(parts):  # the query stops and restarts between the files
        counts = StreamRollingCount(f"{tmp_path}/out", f"{tmp_path}/state", "a", "rowtime", order)

        def twice(batch, batch_id):  # as if every batch came again after a failure
            counts.write_batch(batch, batch_id)
            counts.write_batch(batch, batch_id)

        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{tmp_path}/in")
        with state_on_disk(spark):
            released = in_time_order([jobs.file_stream(spark, f"{tmp_path}/in", schema)], "rowtime", 1000, "5 seconds")
            jobs.wait(released.writeStream.foreachBatch(twice).option("checkpointLocation", f"{tmp_path}/ck").trigger(**NOW).start())
    got = sorted((tuple(r)[:5] for r in spark.read.parquet(f"{tmp_path}/out").collect()), key=str)
    want = sorted((tuple(r) for r in rolling_key_count(spark.createDataFrame(rows, schema), "a", order, "rowtime").select(
        "file_name", "line_no", "a", "rowtime", "rolling_count").collect()), key=str)
    assert got == want


def test_rows_wait_in_sparks_own_state_with_all_their_copies(spark, few_partitions, tmp_path, capfd):
    schema = "k string, at long"
    rows = [("a", 1000), ("a", 1000), (None, 1000), (None, 1000), ("b", 2000), ("c", None)]
    spark.createDataFrame([*rows, ("end", 10**9)], schema).write.parquet(f"{tmp_path}/in")
    with state_on_disk(spark):
        query = in_time_order([jobs.file_stream(spark, f"{tmp_path}/in", schema)], "at", 1000, "1 second").writeStream.option(
            "checkpointLocation", f"{tmp_path}/ck").trigger(**NOW).start(f"{tmp_path}/out", "parquet", "append")
        jobs.wait(query)
    query.explain()
    plan = capfd.readouterr().out
    assert "StateStoreSave" in plan and "PySpark" not in plan  # Python would hold a task's rows in memory at once
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()), key=repr) == sorted(rows[:-1], key=repr)


def test_rolling_count_of_action_files_holds_no_rows_in_python(spark, few_partitions, tmp_path, capfd):
    lines = ["a|1|1|1000", "a|1|1|1000", "a|1|1|2000", "a|1|1|3000", "|1|1|1500", "end|1|1|9000000"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "f.csv").write_text("\n".join(lines))
    query = jobs.start_rolling_count(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck", trigger=NOW)
    jobs.wait(query)
    query.explain()
    plan = capfd.readouterr().out
    assert "StateStoreSave" in plan and "PySpark" not in plan
    got = {(r.line_no, r.rolling_count) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {(1, 1), (2, 2), (3, 3), (4, 3), (5, 0)}


def _orders(rows):
    """Orders from (order_id, user_id, amount, rowtime in seconds)."""
    schema = pa.schema([("order_id", pa.int64()), ("user_id", pa.int64()), ("product", pa.string()), ("amount", pa.int32()),
                        ("currency", pa.string()), ("rowtime", pa.int64()), ("arrival_time", pa.timestamp("us"))])
    return pa.Table.from_pylist([{"order_id": i, "user_id": u, "amount": n, "rowtime": s * 1000} for i, u, n, s in rows], schema)


def test_window_sums_drop_late_rows_and_withhold_open_windows(spark, tmp_path):
    src = str(tmp_path / "in")
    for i, rows in enumerate([[(1, 7, 5, 10), (2, 7, 6, 50), (3, 7, 1, 75)], [(4, 7, 2, 80), (5, 8, 3, 200)],
                              [(6, 7, 100, 20), (7, 8, 4, 205)]]):  # order 6 comes after its window has closed
        _put(src, f"o{i}.parquet", _orders(rows), 100 + i)
    jobs.wait(jobs.start_window_sums(spark, src, f"{tmp_path}/out", f"{tmp_path}/ck", 1, trigger=NOW, max_files_per_trigger=1))
    got = {(r.user_id, r.window_start.minute, r.amount_sum) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {(7, 0, 11), (7, 1, 3)}


def test_processing_time_lies_within_the_run(spark, tmp_path):
    _put(str(tmp_path / "in"), "o.parquet", _orders([(1, 7, 5, 10), (2, None, None, 50)]), 100)
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    jobs.wait(jobs.start_processing_time_stamp(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck", trigger=NOW))
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    times = [r.proc_time for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert len(times) == 2 and all(start - dt.timedelta(milliseconds=1) <= t <= end for t in times)


def test_hourly_average_of_user_ids_is_an_integer(spark, tmp_path):
    schema = pa.schema([("hit_id", pa.int64()), ("userid", pa.int32()), ("page", pa.string()), ("hit_time", pa.timestamp("us"))])
    _put(str(tmp_path / "in"), "h.parquet", pa.Table.from_pylist([{"userid": u} for u in (1, 2, 5, 3, None)], schema), 100)
    table = KeyedTable(f"{tmp_path}/t", ["window_start"])
    jobs.wait(jobs.start_proctime_hourly_avg(spark, f"{tmp_path}/in", table, f"{tmp_path}/ck", trigger=NOW))
    rows = table.read(spark).collect()
    assert [(r.avg_userid, r.hits) for r in rows] == [(2, 5)]  # 11 div 4


def test_location_stream_keeps_every_record_when_calls_never_return(spark, tmp_path):
    def client(timeout_s):
        """A made-up service that answers for one longitude and hangs for all others."""
        def ask(coordinate):
            if not coordinate.startswith("1,"):
                time.sleep(3600)
            return '{"regeocode": {"addressComponent": {"province": "North"}}}'
        return ask

    schema = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                        ("msg_key", pa.string()), ("value", pa.string()), ("kafka_time", pa.timestamp("us"))])
    values = [["d1,x,2026-03-02 00:00:00,1,2", "short", None], ["d2,y,2026-03-02 00:00:01,3,4", "d1,x,-,1,2", "d3,z,-,5,6"]]
    started = time.monotonic()
    for i, part in enumerate(values):  # the second file comes after a restart
        _put(f"{tmp_path}/in", f"r{i}.parquet", pa.Table.from_pylist(
            [{"topic": "t", "kafka_partition": i, "kafka_offset": n, "value": v} for n, v in enumerate(part)], schema), 100 + i)
        jobs.wait(jobs.start_location_enrichment(
            spark, jobs.file_stream(spark, f"{tmp_path}/in", jobs.LOCATION_RECORD_SCHEMA), f"{tmp_path}/out", f"{tmp_path}/short",
            f"{tmp_path}/ck", lambda coords: ask_service(coords, client, max_in_flight=1, timeout_s=0.3), trigger=NOW))
    got = {(r.id, r.kafka_partition, r.province) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {("d1", 0, "North"), ("d2", 1, None), ("d1", 1, "North"), ("d3", 1, None)}
    assert spark.read.parquet(f"{tmp_path}/short").count() == 2
    assert time.monotonic() - started < 120


def test_a_repeat_after_a_restart_is_not_emitted(spark, few_partitions, tmp_path):
    at = dt.datetime(2026, 3, 2)
    rows = [(1, None, "tea", 2, None, 5, at), (2, 7, None, None, "Euro", 6, at), (2, 7, "", None, "Euro", 6, at)]
    for within in (None, "1 day"):
        base = f"{tmp_path}/{within}"
        for part in (rows[:2] + rows[:1], rows):
            spark.createDataFrame(part, jobs.ORDER_SCHEMA).write.mode("append").parquet(f"{base}/in")
            jobs.wait(jobs.start_distinct_orders(spark, f"{base}/in", f"{base}/out", f"{base}/ck", within, NOW))
        assert sorted(map(tuple, spark.read.parquet(f"{base}/out").collect()), key=repr) == sorted(rows, key=repr)


def test_writers_of_a_micro_batch_start_once_it_is_stored_whole(spark):
    stored = []

    def write(batch, batch_id):
        infos = [i for i in spark.sparkContext._jsc.sc().getRDDStorageInfo() if i.numPartitions() == 7]
        stored.append((batch.count(), batch_id, [i.numCachedPartitions() for i in infos]))

    computed_once(write)(spark.range(0, 20, 1, 7).selectExpr("nullif(id, 3) AS id"), 5)
    computed_once(write)(spark.range(0, 20, 1, 7).where("id % 2 > 1"), 6)
    assert stored == [(20, 5, [7]), (0, 6, [7])]
    assert not [i for i in spark.sparkContext._jsc.sc().getRDDStorageInfo() if i.numPartitions() == 7]

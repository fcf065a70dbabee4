import decimal

import duckdb
import pytest

from rill.session import shared_dir
from rill.sinks.files import insert_by_position, read_csv, register_sink_table, write_csv, write_csv_partitioned
from rill.sinks.jdbc import jdbc_upsert_handler, merge_statements
from rill.streaming.keyed import KeyedTable


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [(" lead", 1, "a"), ("trail ", 2, "b"), ("", 3, "c"), (None, 4, "d"), ('q"u,o', 5, "e"), ("数", 6, "f")]
    df = spark.createDataFrame(rows, "a string, n int, k string")
    write_csv(df, str(tmp_path / "out"))
    back = {r.n: r.a for r in read_csv(spark, str(tmp_path / "out"), "a string, n int, k string").collect()}
    want = {n: a for a, n, _ in rows}
    want[3] = None  # an empty string reads back as NULL in CSV
    assert back == want


def test_partitioned_csv_keeps_day_as_text(spark, tmp_path):
    df = spark.createDataFrame([("x", 1, "20260302"), ("y", 2, "20260303"), (None, 3, "20260302")],
                               "a string, cnt long, dt string")
    back = write_csv_partitioned(spark, df, str(tmp_path / "p"), "a string, cnt long, dt string", "dt")
    assert dict(back.dtypes)["dt"] == "string"
    assert sorted(back.collect(), key=lambda r: r.cnt) == sorted(df.collect(), key=lambda r: r.cnt)
    assert sorted(p.name for p in (tmp_path / "p").iterdir() if p.name.startswith("dt=")) == [
        "dt=20260302", "dt=20260303"]


def test_insert_by_position_casts_and_fails_on_overflow(spark, tmp_path):
    table = register_sink_table(spark, "conform", "order_no DECIMAL(20,2), item STRING, qty BIGINT",
                                str(tmp_path / "t"))
    insert_by_position(spark.createDataFrame([(7, "x", 3)], "id long, product string, amount int"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(decimal.Decimal("7.00"), "x", 3)]
    too_big = spark.createDataFrame([(decimal.Decimal("9000000000000000000"), "y", 1)], "id decimal(20,0), p string, a int")
    with pytest.raises(Exception):
        insert_by_position(too_big, table)


def test_upserts_keep_one_row_per_key_and_drop_their_staging_tables(spark, monkeypatch):
    database = duckdb.connect()
    database.execute("CREATE TABLE daily (day_str VARCHAR, pv BIGINT)")

    def write(writer, url, table, properties):
        """Stands in for the JDBC writer: the database is in this process."""
        database.execute(f"CREATE TABLE {table} (day_str VARCHAR, pv BIGINT)")
        database.executemany(f"INSERT INTO {table} VALUES (?, ?)", [tuple(row) for row in batch.collect()])

    monkeypatch.setattr(type(spark.range(1).write), "jdbc", write)
    upsert = jdbc_upsert_handler("jdbc:none", "daily", ["day_str"], database.execute)
    for number, rows in enumerate([[("d1", 1), (None, 2)], [("d1", 3), ("d2", 1)], [(None, 5)], [(None, 5)]]):
        batch = spark.createDataFrame(rows, "day_str string, pv long")
        upsert(batch, number)
    assert set(database.execute("FROM daily").fetchall()) == {("d1", 3), ("d2", 1), (None, 5)}
    assert database.execute("SELECT count(*) FROM daily").fetchone() == (3,)
    assert database.execute("SHOW TABLES").fetchall() == [("daily",)]


def test_mysql_upsert_matches_null_keys():
    delete, insert = merge_statements("d", "s", ["k"], ["pv"], "mysql")
    assert delete == "DELETE t FROM d t JOIN s s ON t.k <=> s.k" and insert == "INSERT INTO d (k, pv) SELECT k, pv FROM s"


def test_keyed_table_replay_is_a_no_op(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "k"), ["day"])
    b0 = spark.createDataFrame([("d1", 1), ("d2", 5), (None, 2)], "day string, pv long")
    b1 = spark.createDataFrame([("d1", 3)], "day string, pv long")
    table.write_batch(b0, 0)
    table.write_batch(b1, 1)
    first = sorted(table.read(spark).collect(), key=str)
    table.write_batch(b1, 1)
    assert sorted(table.read(spark).collect(), key=str) == first
    assert {(r.day, r.pv) for r in first} == {("d1", 3), ("d2", 5), (None, 2)}


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = [("F\nx\r\n", 1), ("\x1b1 plain \\n", 2), (None, 3)]
    write_csv(spark.createDataFrame(rows, "word string, n int"), str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), "word string, n int")
    assert sorted((tuple(r) for r in back.collect()), key=lambda r: r[1]) == rows


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())

"""The revenue board equals the totals of all rows, whichever stream runs ahead."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from rill.streaming import revenue
from rill.streaming.jobs import NOW, ORDER_SCHEMA, RATE_SCHEMA, SHOPPER_SCHEMA, wait
from rill.streaming.keyed import KeyedTable

START = dt.datetime(2026, 3, 2)


def _tables(seed):
    rng = random.Random(seed)

    def time():
        return START + dt.timedelta(minutes=rng.randrange(4_000))

    rates = [(i, rng.choice(["Euro", "Yen"]), rng.choice([None, 2, 3, 5, 7]), time()) for i in range(12)]
    rates += [(90, "Euro", 11, rates[0][3]), (91, "Euro", 13, rates[0][3])]  # ties go to the greater id
    orders = [(2**60 + i, rng.choice([None, 1, 2, 3, 4, 9]), "Tea", rng.choice([None, -2, 1, 4]),
               rng.choice(["Euro", "Yen", "euro", None]), 0, time()) for i in range(90)]
    shoppers = [(1, "A", 20, "Lyon", START), (2, "B", 20, "Rome", START), (3, "C", 20, None, START), (4, "D", 20, "Lyon", START)]
    return orders + orders[:9], rates, shoppers


def _expected(orders, rates, shoppers):
    city = {s[0]: s[3] for s in shoppers}
    totals, unvalued = defaultdict(lambda: [0, 0]), set()
    for order_id, user, _, amount, currency, _, at in set(orders):
        versions = [(t, i, rate) for i, c, rate, t in rates if c == currency and t <= at]
        rate = max(versions)[2] if versions else None
        if rate is None or amount is None:
            unvalued.add(order_id)
        else:
            total = totals[city.get(user), at.date()]
            total[0] += 1
            total[1] += rate * amount
    return {(c, d, n, r) for (c, d), (n, r) in totals.items()}, unvalued


@pytest.mark.parametrize("ahead", [("orders", "rates", "shoppers"), ("shoppers", "rates", "orders")])
def test_any_stream_may_run_ahead(spark, few_partitions, tmp_path, ahead):
    tables = dict(zip(("orders", "rates", "shoppers"), _tables(len(ahead[0]) + len(ahead[1]))))
    schemas = {"orders": ORDER_SCHEMA, "rates": RATE_SCHEMA, "shoppers": SHOPPER_SCHEMA}
    path = {name: str(tmp_path / name) for name in (*tables, "changes", "moves")}
    table = KeyedTable(str(tmp_path / "board"), ["city", "day"])
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(path[name])
    for name, half in itertools.product(ahead, (0, 1)):  # every part comes alone, and all queries stop after it
        spark.createDataFrame(tables[name][half::2], schemas[name]).write.mode("append").parquet(path[name])
        wait(revenue.start_order_values(spark, path["orders"], path["rates"], path["changes"], str(tmp_path / "c1"), NOW))
        wait(revenue.start_city_moves(spark, path["changes"], path["shoppers"], path["moves"], str(tmp_path / "c2"), NOW))
        wait(revenue.start_city_totals(spark, path["changes"], path["moves"], table, str(tmp_path / "c3"), NOW))
    board, unvalued = _expected(*tables.values())
    assert {tuple(r) for r in revenue.city_revenue(spark, table).collect()} == board
    assert {r["order_id"] for r in revenue.unvalued_orders(spark, path["changes"]).collect()} == unvalued


def test_totals_read_every_change_and_move_once(spark, few_partitions, tmp_path):
    day = START.date()
    changes = [(1, day, 2, 10, None, True), (None, day, 1, 5, None, True), (2, day, 1, -7, None, True)]
    moves = [("Lyon", day, 2, 10), ("", day, 1, None)]  # a missing sum takes nothing from the unknown city
    spark.createDataFrame(changes, revenue.CHANGE_SCHEMA).write.partitionBy("valued").parquet(f"{tmp_path}/changes")
    spark.createDataFrame(moves, revenue.MOVE_SCHEMA).write.parquet(f"{tmp_path}/moves")
    table = KeyedTable(f"{tmp_path}/board", ["city", "day"])
    query = revenue.start_city_totals(spark, f"{tmp_path}/changes", f"{tmp_path}/moves", table, f"{tmp_path}/c", NOW)
    wait(query)
    assert {tuple(r) for r in table.read(spark).collect()} == {("Lyon", day, 2, 10), ("", day, 1, None), (None, day, 1, -2)}
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(changes) + len(moves)

"""Live revenue for each city and day, from streams of orders, rates and shoppers in any order.

Three chained queries keep the board.  Their files and state commit exactly once.

1. ``start_order_values`` turns orders and rates into signed changes of each user's daily totals.
2. ``start_city_moves`` joins the changes to the shoppers, whichever side comes first.
3. ``start_city_totals`` adds up both.  Each change first counts for the unknown city
   (null), and a move takes it from there to the shopper's city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.plans.rates import ARRIVAL_CONVERSION_SQL
from rill.streaming.jobs import EVERY_10S, ORDER_SCHEMA, RATE_SCHEMA, SHOPPER_SCHEMA, file_stream
from rill.streaming.keyed import KeyedTable
from rill.streaming.pricing import value_changes
from rill.streaming.state import make_folder, state_on_disk

CHANGE_SCHEMA = "user_id BIGINT, day DATE, orders BIGINT, revenue BIGINT, order_id BIGINT, valued BOOLEAN"
MOVE_SCHEMA = "city STRING, day DATE, orders BIGINT, revenue BIGINT"


def start_order_values(spark: SparkSession, orders: str, rates: str, changes: str, checkpoint: str,
                       trigger: dict = EVERY_10S) -> StreamingQuery:
    """Append the changes of :func:`~rill.streaming.pricing.value_changes` to ``changes``, apart by ``valued``."""
    rows = value_changes(file_stream(spark, orders, ORDER_SCHEMA), file_stream(spark, rates, RATE_SCHEMA))
    with state_on_disk(spark):
        return (rows.writeStream.format("parquet").partitionBy("valued").option("path", changes)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _changes(spark: SparkSession, changes: str) -> DataFrame:
    return file_stream(spark, make_folder(spark, changes), CHANGE_SCHEMA).where("valued")


def start_city_moves(spark: SparkSession, changes: str, shoppers: str, moves: str, checkpoint: str,
                     trigger: dict = EVERY_10S) -> StreamingQuery:
    """Append a row to ``moves`` for each change whose user has a city."""
    cities = file_stream(spark, shoppers, SHOPPER_SCHEMA).where("city is not null").select(
        F.col("user_id").alias("shopper"), "city")
    rows = _changes(spark, changes).join(cities, F.col("user_id") == F.col("shopper")).select(
        "city", "day", "orders", "revenue")
    with state_on_disk(spark):
        return (rows.writeStream.format("parquet").option("path", moves)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_city_totals(spark: SparkSession, changes: str, moves: str, table: KeyedTable, checkpoint: str,
                      trigger: dict = EVERY_10S) -> StreamingQuery:
    """Keep ``table`` (keyed by ``city, day``) at the totals of all changes and moves."""
    unknown_city = F.lit(None).cast("string")
    unknown = _changes(spark, changes).select(unknown_city.alias("city"), "day", "orders", "revenue")
    # Each move gives both of its rows at once: named twice in a union, its files would be read twice.
    moved = file_stream(spark, make_folder(spark, moves), MOVE_SCHEMA).select("day", F.stack(
        F.lit(2), "city", "orders", "revenue", unknown_city, -F.col("orders"), -F.col("revenue")).alias("city", "orders", "revenue"))
    totals = unknown.unionByName(moved).groupBy("city", "day").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    with state_on_disk(spark):
        return (totals.writeStream.outputMode("update").foreachBatch(table.write_batch)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def city_revenue(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The board: ``city, day, orders, revenue`` for every city and day that has a valued order."""
    return table.read(spark).where("orders > 0").select("city", "day", "orders", "revenue")


def unvalued_orders(spark: SparkSession, changes: str) -> DataFrame:
    """The quarantine: ``order_id, user_id, day`` of the orders that have no value so far."""
    rows = spark.read.schema(CHANGE_SCHEMA).parquet(changes).where("not valued")
    return rows.groupBy("order_id", "user_id", "day").agg(F.sum("orders").alias("left")).where("left > 0").drop("left")


#: The board once everything has been read (DuckDB dialect).
LIVE_CITY_REVENUE_SQL = f"""
WITH v AS (SELECT DISTINCT order_id, user_id, arrival_time, converted FROM ({ARRIVAL_CONVERSION_SQL}))
SELECT s.city, CAST(v.arrival_time AS DATE) AS day, count(*) AS orders, CAST(sum(v.converted) AS BIGINT) AS revenue
FROM v LEFT JOIN shoppers s ON s.user_id = v.user_id
WHERE v.converted IS NOT NULL GROUP BY ALL
"""

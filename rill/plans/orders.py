"""Jobs over the order feed (``order_events``) and the user table (``shoppers``).

``order_events`` holds one delivered order per row: ``rowtime`` is the event
time in epoch milliseconds, ``arrival_time`` the time the row reached the
system.  Repeated deliveries are identical rows and each counts unless a job
removes them.  One user holds a large share of the orders, so every
per-user job aggregates map-side before it shuffles, and joins to
``shoppers`` happen after the orders have been reduced to one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.time import HOUR_MS, MINUTE_MS, epoch_us_of, utc_from_epoch_ms
from rill.functions.udfs import register_int_add, register_int_add_sql, register_stringify
from rill.operators.aggregates import count_non_null, distinct_rows, integer_average, record_multiplicity
from rill.operators.changelog import retract_changelog
from rill.operators.lateness import late_rows
from rill.operators.running import choose_bucket_width
from rill.session import work_dir
from rill.sinks.files import conform_to, insert_by_position, register_sink_table
from rill.sources.tables import load


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "order_events")


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "shoppers")


def order_count_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per user counting rows with a known product (NULL user is a group)."""
    return count_non_null(orders(spark, folder), ["user_id"], "product", "cnt")


def order_record_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact order record occurs (repeated deliveries show as copies > 1)."""
    return record_multiplicity(orders(spark, folder), "copies")


def order_events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order record once (all columns compared, NULL equal to NULL)."""
    return distinct_rows(orders(spark, folder))


def _window_sums(df: DataFrame, size_ms: int) -> DataFrame:
    start = F.col("rowtime") - F.pmod(F.col("rowtime"), F.lit(size_ms))
    return df.groupBy("user_id", start.alias("_start")).agg(
        F.sum("amount").cast("bigint").alias("amount_sum"))


def order_user_minute_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Amount per user in one-minute event-time windows (every row counts)."""
    sums = _window_sums(orders(spark, folder), MINUTE_MS)
    return sums.select("user_id", utc_from_epoch_ms("_start").alias("window_start"), "amount_sum")


def order_user_3min_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Amount per user in three-minute event-time windows, with each window's end."""
    size = 3 * MINUTE_MS
    sums = _window_sums(orders(spark, folder), size)
    return sums.select("user_id", utc_from_epoch_ms(F.col("_start") + F.lit(size)).alias("window_end"),
                       "amount_sum")


def hourly_order_avg_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Integer average amount per user and event-time hour (truncated toward zero)."""
    rows = orders(spark, folder).where(F.col("user_id").isNotNull())
    start = F.col("rowtime") - F.pmod(F.col("rowtime"), F.lit(HOUR_MS))
    avg = integer_average(rows.select("user_id", start.alias("_start"), "amount"),
                          ["user_id", "_start"], "amount", "avg_amount")
    return avg.select("user_id", utc_from_epoch_ms(F.col("_start") + F.lit(HOUR_MS)).alias("hour_end"),
                      "avg_amount")


def late_order_report(spark: SparkSession, folder: str, delay_ms: int = 10_000) -> DataFrame:
    """Orders whose event time is behind a ``delay_ms`` watermark when they arrive."""
    rows = orders(spark, folder).select("order_id", "user_id", "rowtime", "arrival_time")
    return late_rows(rows, "rowtime", "arrival_time", delay_ms).select(
        "order_id", "user_id", "rowtime", "arrival_time", "watermark_ms", "lateness_ms")


def order_shopper_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of orders to shoppers on user id.

    Spark picks the strategy: a broadcast of ``shoppers`` when its measured
    size is under the broadcast threshold, else a sort-merge join whose
    skewed partitions (the hot user) adaptive execution splits.
    """
    o = orders(spark, folder).select("order_id", "user_id", "product", "amount")
    s = shoppers(spark, folder).select("user_id", "name", "age")
    return o.join(s, "user_id", "inner").select("order_id", "user_id", "product", "amount", "name", "age")


def young_shopper_spend(spark: SparkSession, folder: str, max_age: int = 27) -> DataFrame:
    """Total amount per shopper name for shoppers younger than ``max_age``.

    Orders are summed per user first (map-side combined), so the join sees one
    row per user and the hot user costs nothing extra.
    """
    per_user = orders(spark, folder).groupBy("user_id").agg(F.sum("amount").alias("_amt"))
    young = shoppers(spark, folder).where(F.col("age") < max_age).select("user_id", "name")
    return (per_user.join(young, "user_id", "inner")
            .groupBy("name").agg(F.sum("_amt").cast("bigint").alias("total")))


def city_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and distinct buyers per shopper city (orders reduced per user first)."""
    per_user = orders(spark, folder).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    s = shoppers(spark, folder).select("user_id", "city")
    return (per_user.join(s, "user_id", "inner")
            .groupBy("city").agg(F.sum("_n").cast("bigint").alias("orders"),
                                 F.count(F.lit(1)).cast("bigint").alias("buyers")))


#: Row type of the order sink, in column order.
ORDER_SINK_SCHEMA = "order_no DECIMAL(20,2), item STRING, qty BIGINT, happened_at TIMESTAMP_NTZ"


def order_sink_conform(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Insert orders into a sink with a declared row type, by column position.

    Columns ``order_id, product, amount, rowtime`` land in ``order_no, item,
    qty, happened_at``; each value is cast to the sink type and a value that
    does not fit fails the job.  Returns the sink's contents.
    """
    src = orders(spark, folder).select("order_id", "product", "amount",
                                       utc_from_epoch_ms("rowtime").alias("rowtime"))
    path = target or work_dir(spark, "order-sink")
    table = register_sink_table(spark, "order_sink", ORDER_SINK_SCHEMA, path)
    insert_by_position(conform_to(src, ORDER_SINK_SCHEMA), table)
    return spark.table(table)


def udf_int_add(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a registered integer addition to every shopper: ``next_age = f(age, 1)``.

    The function is registered by program and by SQL statement; the SQL form
    is inlined into generated code and gives the result.
    """
    register_int_add(spark, "int_add")
    name = register_int_add_sql(spark, "int_add_sql")
    return shoppers(spark, folder).select("user_id", "age", F.expr(f"{name}(age, 1)").alias("next_age"))


def udf_stringify(spark: SparkSession, folder: str) -> DataFrame:
    """Stringify an integer, a boolean and a text value with one SQL function."""
    name = register_stringify(spark, "stringify")
    return orders(spark, folder).select(
        "order_id",
        F.expr(f"{name}(amount)").alias("amount_text"),
        F.expr(f"{name}(amount > 0)").alias("positive_text"),
        F.expr(f"{name}(product)").alias("product_text"))


def order_projection(df: DataFrame) -> DataFrame:
    """Orders with amount other than 3, columns swapped, as insert-only changes.

    Works on a batch or a streaming DataFrame (append mode).
    """
    return (df.where(F.col("amount") != 3)
            .select(F.lit(True).alias("is_add"), "product", "amount"))


def _bucket_us(df: DataFrame, keys: list[str], bucket_seconds: int | None) -> int:
    """The arrival-time bucket width in microseconds; ``None`` sizes it from the data."""
    if bucket_seconds is None:
        return choose_bucket_width(df, keys, epoch_us_of("arrival_time"))
    return bucket_seconds * 1_000_000


def order_user_count_changelog(spark: SparkSession, folder: str,
                               bucket_seconds: int | None = None) -> DataFrame:
    """Running per-user order count (rows with a product) as add/withdraw changes.

    Rows are taken in arrival order (``arrival_time``, then ``order_id``).
    ``bucket_seconds`` cuts each user's history into arrival-time slices that
    run in parallel; ``None`` sizes the slices from the data so the busiest
    user-slice stays a few million rows.
    """
    o = orders(spark, folder).select("user_id", "product", "arrival_time", "order_id")
    bucket = F.floor(epoch_us_of("arrival_time") / F.lit(_bucket_us(o, ["user_id"], bucket_seconds)))
    return retract_changelog(o, ["user_id"], ["arrival_time", "order_id"], bucket,
                             kind="count", value="product", out="cnt")


def euro_amount_changelog(spark: SparkSession, folder: str, currency: str = "Euro",
                          bucket_seconds: int | None = None) -> DataFrame:
    """Running total of one currency's order amounts as add/withdraw changes
    (``bucket_seconds=None`` sizes the arrival-time slices from the data)."""
    o = (orders(spark, folder).where(F.col("currency") == currency)
         .select("amount", "arrival_time", "order_id"))
    bucket = F.floor(epoch_us_of("arrival_time") / F.lit(_bucket_us(o, [], bucket_seconds)))
    return retract_changelog(o, [], ["arrival_time", "order_id"], bucket,
                             kind="sum", value="amount", out="total")


# Expected-result SQL (DuckDB dialect) over the stored tables.

ORDER_COUNT_BY_USER_SQL = "SELECT user_id, count(product) AS cnt FROM order_events GROUP BY user_id"

ORDER_RECORD_MULTIPLICITY_SQL = """
SELECT order_id, user_id, product, amount, currency, rowtime, arrival_time, count(*) AS copies
FROM order_events GROUP BY ALL
"""

ORDER_EVENTS_DEDUP_SQL = "SELECT DISTINCT * FROM order_events"

ORDER_USER_MINUTE_SUMS_SQL = """
SELECT user_id, time_bucket(INTERVAL 1 MINUTE, epoch_ms(rowtime), TIMESTAMP '1970-01-01') AS window_start,
  CAST(sum(amount) AS BIGINT) AS amount_sum
FROM order_events GROUP BY ALL
"""

ORDER_USER_3MIN_SUMS_SQL = """
SELECT user_id,
  time_bucket(INTERVAL 3 MINUTE, epoch_ms(rowtime), TIMESTAMP '1970-01-01') + INTERVAL 3 MINUTE AS window_end,
  CAST(sum(amount) AS BIGINT) AS amount_sum
FROM order_events GROUP BY ALL
"""

HOURLY_ORDER_AVG_AMOUNT_SQL = """
SELECT user_id,
  time_bucket(INTERVAL 1 HOUR, epoch_ms(rowtime), TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR AS hour_end,
  CAST(CASE WHEN count(amount) = 0 THEN NULL ELSE sum(amount) // count(amount) END AS INTEGER) AS avg_amount
FROM order_events WHERE user_id IS NOT NULL GROUP BY ALL
"""

LATE_ORDER_REPORT_SQL = """
WITH w AS (
  SELECT order_id, user_id, rowtime, arrival_time,
    max(rowtime) OVER (ORDER BY arrival_time
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - 10000
      AS watermark_ms
  FROM order_events
)
SELECT order_id, user_id, rowtime, arrival_time, watermark_ms, watermark_ms - rowtime AS lateness_ms
FROM w WHERE rowtime < watermark_ms
"""

ORDER_SHOPPER_JOIN_SQL = """
SELECT o.order_id, o.user_id, o.product, o.amount, s.name, s.age
FROM order_events o JOIN shoppers s ON o.user_id = s.user_id
"""

YOUNG_SHOPPER_SPEND_SQL = """
SELECT s.name, CAST(sum(o.amount) AS BIGINT) AS total
FROM order_events o JOIN shoppers s ON o.user_id = s.user_id
WHERE s.age < 27 GROUP BY s.name
"""

CITY_ORDER_COUNTS_SQL = """
SELECT s.city, count(*) AS orders, count(DISTINCT o.user_id) AS buyers
FROM order_events o JOIN shoppers s ON o.user_id = s.user_id GROUP BY s.city
"""

ORDER_SINK_CONFORM_SQL = """
SELECT CAST(order_id AS DECIMAL(20,2)) AS order_no, product AS item, CAST(amount AS BIGINT) AS qty,
  epoch_ms(rowtime) AS happened_at
FROM order_events
"""

UDF_INT_ADD_SQL = "SELECT user_id, age, age + 1 AS next_age FROM shoppers"

UDF_STRINGIFY_SQL = """
SELECT order_id, CAST(amount AS VARCHAR) AS amount_text,
  CASE WHEN amount IS NULL THEN NULL WHEN amount > 0 THEN 'true' ELSE 'false' END AS positive_text,
  product AS product_text
FROM order_events
"""

ORDER_PROJECTION_STREAM_SQL = """
SELECT true AS is_add, product, amount FROM order_events WHERE amount <> 3
"""

ORDER_USER_COUNT_CHANGELOG_SQL = """
WITH r AS (
  SELECT user_id,
    count(product) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur,
    coalesce(count(product) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev,
    row_number() OVER w AS rn
  FROM order_events
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_time, order_id)
), c AS (
  SELECT user_id, cur, prev, rn,
    1 + sum(CASE WHEN rn > 1 AND cur IS DISTINCT FROM prev THEN 1 ELSE 0 END)
      OVER (PARTITION BY user_id ORDER BY rn) AS change_no
  FROM r
)
SELECT user_id, change_no, true AS is_add, cur AS cnt FROM c WHERE rn = 1 OR cur IS DISTINCT FROM prev
UNION ALL
SELECT user_id, change_no, false AS is_add, prev AS cnt FROM c WHERE rn > 1 AND cur IS DISTINCT FROM prev
"""

EURO_AMOUNT_CHANGELOG_SQL = """
WITH e AS (SELECT * FROM order_events WHERE currency = 'Euro'),
r AS (
  SELECT CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cur,
    CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS prev,
    row_number() OVER w AS rn
  FROM e
  WINDOW w AS (ORDER BY arrival_time, order_id)
), c AS (
  SELECT cur, prev, rn,
    1 + sum(CASE WHEN rn > 1 AND cur IS DISTINCT FROM prev THEN 1 ELSE 0 END) OVER (ORDER BY rn) AS change_no
  FROM r
)
SELECT change_no, true AS is_add, cur AS total FROM c WHERE rn = 1 OR cur IS DISTINCT FROM prev
UNION ALL
SELECT change_no, false AS is_add, prev AS total FROM c WHERE rn > 1 AND cur IS DISTINCT FROM prev
"""

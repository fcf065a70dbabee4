"""Currency conversion jobs over the rate history (``currency_rates``).

``currency_rates`` is a versioned table: each row is a new rate of its
currency, valid from ``rate_time``; several versions at one time are ordered
by ``rate_id``.  Orders are priced at the version in force at their
processing time (``arrival_time``) or their event time (``rowtime``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.time import HOUR_MS, epoch_us_of, utc_from_epoch_ms
from rill.operators.running import choose_bucket_width
from rill.operators.temporal import as_of_join, snapshot_as_of
from rill.sources.tables import load


def rates(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "currency_rates")


def rate_snapshot_as_of(spark: SparkSession, folder: str,
                        as_of: dt.datetime = dt.datetime(2026, 3, 16)) -> DataFrame:
    """The rate version of every currency in force at ``as_of`` (UTC wall clock)."""
    at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return snapshot_as_of(rates(spark, folder), "r_currency", "rate_time", "rate_id", at, ["r_rate"]) \
        .select("r_currency", "rate_id", "r_rate", "rate_time")


def convert_orders(orders: DataFrame, rate_history: DataFrame, probe: str = "arrival",
                   bucket_seconds: int | None = None, keep_unmatched: bool = False) -> DataFrame:
    """Price orders at the rate version of their exact currency text.

    ``probe="arrival"`` uses ``arrival_time`` (processing time); ``"event"``
    uses ``rowtime`` (event time, epoch ms).  Adds ``rate_id``, ``r_rate`` and
    ``converted = amount * r_rate`` (BIGINT; NULL when either is NULL).
    Unmatched orders are dropped unless ``keep_unmatched``; duplicates stay.  ``bucket_seconds`` cuts
    each currency's time axis into slices joined in parallel; ``None`` sizes
    them from the orders so the busiest currency-slice stays a few million rows.
    """
    probe_us = epoch_us_of("arrival_time") if probe == "arrival" else F.col("rowtime") * F.lit(1000)
    bucket_us = (choose_bucket_width(orders, ["currency"], probe_us) if bucket_seconds is None
                 else bucket_seconds * 1_000_000)
    joined = as_of_join(orders, rate_history, probe_key=F.col("currency"), probe_time_us=probe_us,
                        version_key=F.col("r_currency"), version_time_us=epoch_us_of("rate_time"),
                        version_seq=F.col("rate_id"), version_payload=["rate_id", "r_rate"],
                        bucket_us=bucket_us, keep_unmatched=keep_unmatched)
    return joined.withColumn("converted", (F.col("amount").cast("bigint") * F.col("r_rate")).cast("bigint"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "order_events").select(
        "order_id", "user_id", "currency", "amount", "rowtime", "arrival_time")


def _rates(spark: SparkSession, folder: str) -> DataFrame:
    return rates(spark, folder).select("rate_id", "r_currency", "r_rate", "rate_time")


def order_value_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Orders priced at the rate current when they were processed (as-of on arrival)."""
    return convert_orders(_orders(spark, folder), _rates(spark, folder), "arrival").select(
        "order_id", "currency", "amount", "rate_id", "r_rate", "converted")


def order_value_conversion_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Orders priced at the rate valid at their event time (as-of on rowtime)."""
    return convert_orders(_orders(spark, folder), _rates(spark, folder), "event").select(
        "order_id", "currency", "amount", "rate_id", "r_rate", "converted")


def explain_unpriced(orders: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Every order that has no value at its arrival, once, with the reason and the currency probably meant.

    Reasons, the first that applies: ``no_currency``, ``unknown_currency``,
    ``not_yet_rated`` (all versions come later), ``null_rate``, ``null_amount``.  The
    probable currency of an unknown one differs from it only in letter case and outer spaces.
    """
    priced = convert_orders(orders, rate_history, keep_unmatched=True)
    unpriced = priced.where("converted is null").dropDuplicates(["order_id"])
    names = rate_history.groupBy(F.col("r_currency").alias("known")).agg(F.count("*").alias("versions"))
    likely = names.groupBy(_plain("known").alias("plain")).agg(F.min("known").alias("likely_currency"))
    named = unpriced.join(names, F.col("currency") == F.col("known"), "left").join(
        likely, F.col("known").isNull() & (_plain("currency") == F.col("plain")), "left")
    reason = (F.when(F.col("currency").isNull(), "no_currency").when(F.col("known").isNull(), "unknown_currency")
              .when(F.col("rate_id").isNull(), "not_yet_rated").when(F.col("r_rate").isNull(), "null_rate")
              .otherwise("null_amount"))
    return named.select("order_id", "currency", "amount", "arrival_time", reason.alias("reason"), "likely_currency")


def _plain(name: str) -> Column:
    return F.lower(F.trim(name))


def unpriced_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the conversion drops or cannot value."""
    return explain_unpriced(_orders(spark, folder), _rates(spark, folder))


def daily_converted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and converted revenue per currency and arrival day."""
    conv = convert_orders(_orders(spark, folder), _rates(spark, folder), "arrival")
    return conv.groupBy("currency", F.to_date("arrival_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("converted").cast("bigint").alias("revenue"))


def user_hourly_converted_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Converted spend per user and event-time hour (rates as of event time)."""
    conv = convert_orders(_orders(spark, folder), _rates(spark, folder), "event")
    start = F.col("rowtime") - F.pmod(F.col("rowtime"), F.lit(HOUR_MS))
    sums = conv.groupBy("user_id", start.alias("_start")).agg(F.sum("converted").cast("bigint").alias("spend"))
    return sums.select("user_id", utc_from_epoch_ms(F.col("_start") + F.lit(HOUR_MS)).alias("hour_end"), "spend")


# Expected-result SQL (DuckDB dialect) over the stored tables.

RATE_SNAPSHOT_AS_OF_SQL = """
SELECT r_currency, arg_max(rate_id, (rate_time, rate_id)) AS rate_id,
  arg_max(r_rate, (rate_time, rate_id)) AS r_rate, max(rate_time) AS rate_time
FROM currency_rates WHERE rate_time <= TIMESTAMP '2026-03-16 00:00:00'
GROUP BY r_currency
"""

_CONVERSION_SQL = """
WITH r AS (
  SELECT r_currency, rate_time, max(rate_id) AS rate_id FROM currency_rates GROUP BY ALL
), rv AS (
  SELECT r.r_currency, r.rate_time, r.rate_id, c.r_rate
  FROM r JOIN currency_rates c ON c.rate_id = r.rate_id
), o AS (
  SELECT *, {probe} AS probe_time FROM order_events
)
SELECT o.order_id, o.user_id, o.currency, o.amount, o.rowtime, o.arrival_time, rv.rate_id, rv.r_rate,
  CAST(o.amount AS BIGINT) * rv.r_rate AS converted
FROM o ASOF JOIN rv ON o.currency = rv.r_currency AND o.probe_time >= rv.rate_time
"""

ARRIVAL_CONVERSION_SQL = _CONVERSION_SQL.format(probe="arrival_time")
EVENT_CONVERSION_SQL = _CONVERSION_SQL.format(probe="epoch_ms(rowtime)")

ORDER_VALUE_CONVERSION_SQL = f"""
SELECT order_id, currency, amount, rate_id, r_rate, converted FROM ({ARRIVAL_CONVERSION_SQL})
"""

ORDER_VALUE_CONVERSION_EVENT_TIME_SQL = f"""
SELECT order_id, currency, amount, rate_id, r_rate, converted FROM ({EVENT_CONVERSION_SQL})
"""

DAILY_CONVERTED_REVENUE_SQL = f"""
SELECT currency, CAST(arrival_time AS DATE) AS day, count(*) AS orders,
  CAST(sum(converted) AS BIGINT) AS revenue
FROM ({ARRIVAL_CONVERSION_SQL}) GROUP BY ALL
"""

USER_HOURLY_CONVERTED_SPEND_SQL = f"""
SELECT user_id,
  time_bucket(INTERVAL 1 HOUR, epoch_ms(rowtime), TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR AS hour_end,
  CAST(sum(converted) AS BIGINT) AS spend
FROM ({EVENT_CONVERSION_SQL}) GROUP BY ALL
"""

UNPRICED_ORDERS_SQL = f"""
WITH c AS (SELECT DISTINCT order_id, rate_id, r_rate, converted FROM ({ARRIVAL_CONVERSION_SQL})),
o AS (SELECT DISTINCT order_id, currency, amount, arrival_time FROM order_events)
SELECT order_id, currency, amount, arrival_time,
  CASE WHEN currency IS NULL THEN 'no_currency'
       WHEN currency NOT IN (SELECT r_currency FROM currency_rates) THEN 'unknown_currency'
       WHEN rate_id IS NULL THEN 'not_yet_rated' WHEN r_rate IS NULL THEN 'null_rate' ELSE 'null_amount' END AS reason,
  CASE WHEN currency NOT IN (SELECT r_currency FROM currency_rates) THEN (
    SELECT min(r_currency) FROM currency_rates WHERE lower(trim(r_currency)) = lower(trim(currency))) END AS likely_currency
FROM o LEFT JOIN c USING (order_id) WHERE converted IS NULL
"""

"""Page-view jobs over ``page_hits`` (one row per page view)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.time import day_string
from rill.sources.tables import load


def page_hits(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "page_hits")


def daily_views(hits: DataFrame) -> DataFrame:
    """Page views per calendar day of ``hit_time`` (``yyyy-MM-dd``), every row counted."""
    return hits.groupBy(day_string("hit_time").alias("day_str")).agg(F.count(F.lit(1)).alias("pv"))


def daily_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per day, repeated hits and odd user ids included."""
    return daily_views(page_hits(spark, folder))


def daily_page_views_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per day counting each hit id once, with distinct users.

    Repeated rows of a hit are identical, so de-duplicating on ``(day,
    hit_id, userid)`` removes them with a map-side partial aggregate; the second
    aggregate counts hits and distinct users per day.
    """
    hits = page_hits(spark, folder).select(day_string("hit_time").alias("day_str"), "hit_id", "userid")
    once = hits.dropDuplicates(["day_str", "hit_id", "userid"])
    return once.groupBy("day_str").agg(F.count(F.lit(1)).alias("pv"),
                                       F.countDistinct("userid").alias("users"))


DAILY_PAGE_VIEWS_SQL = """
SELECT strftime(hit_time, '%Y-%m-%d') AS day_str, count(*) AS pv FROM page_hits GROUP BY 1
"""

DAILY_PAGE_VIEWS_DEDUP_SQL = """
SELECT strftime(hit_time, '%Y-%m-%d') AS day_str, count(DISTINCT hit_id) AS pv,
  count(DISTINCT userid) AS users
FROM page_hits GROUP BY 1
"""

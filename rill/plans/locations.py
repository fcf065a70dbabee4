"""Device-location feed jobs.

``location_log`` holds the records of the ``device-locations`` topic as a
message-queue consumer sees them (topic, partition, offset, key, value,
timestamp).  A value is the text ``id,name,yyyy-MM-dd HH:mm:ss,lon,lat``.
``geocode_replies`` holds the reverse-geocoding service's reply for each
coordinate text ``lon,lat``; a coordinate without a reply timed out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions import json as J
from rill.functions.text import field, split_fields
from rill.functions.time import epoch_us_of
from rill.operators.enrich import Lookup, enrich_with_lookup
from rill.operators.running import choose_bucket_width
from rill.operators.stays import unbroken_runs
from rill.session import work_dir
from rill.sources.tables import load


DAY_US = 86_400_000_000
YEAR_US = 365 * DAY_US


def location_log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "location_log")


def decode_records(records: DataFrame) -> DataFrame:
    """Queue records to ``(topic, kafka_partition, kafka_offset, line)``: the value as UTF-8 text.

    Works on the stored records and on a stream of them alike.
    """
    return records.select("topic", "kafka_partition", "kafka_offset",
                          F.col("value").cast("string").alias("line"))


def location_feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic with its value decoded as text (batch over the stored log)."""
    return decode_records(location_log(spark, folder))


def split_location(records: DataFrame) -> DataFrame:
    """Fields 1-5 of each value as text (not trimmed; NULL beyond the end)."""
    parts = split_fields("value", ",")
    return records.select("kafka_partition", "kafka_offset",
                          *[field(parts, i + 1).alias(n) for i, n in
                            enumerate(["id", "name", "date", "longitude", "latitude"])])


def location_line_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each location message into id, name, date, longitude and latitude."""
    return split_location(location_log(spark, folder))


def province_of_reply(status: Column, body: Column) -> Column:
    """Province from a reverse-geocoding reply; NULL when there is no usable address.

    NULL for a status other than 200, a body that is not valid JSON, a
    ``regeocode`` that is missing, not an object or empty, or a missing
    ``addressComponent``.  A string province gives its text, any other value
    its compact JSON text.
    """
    v = J.parse(body)
    usable = (status == 200) & J.is_nonempty_object(J.sub_document(v, "$.regeocode"))
    return F.when(usable, J.text_at(v, "$.regeocode.addressComponent.province"))


def geocode_province_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The province of every stored geocoding reply."""
    replies = load(spark, folder, "geocode_replies")
    return replies.select("coord_key", province_of_reply(F.col("http_status"), F.col("body")).alias("province"))


def coordinates(records: DataFrame) -> DataFrame:
    """The distinct coordinate texts (``coord_key``) of the records that have one."""
    parts = split_fields("value", ",")
    return records.where(F.size(parts) >= 5).select(
        F.concat_ws(",", field(parts, 4), field(parts, 5)).alias("coord_key")).distinct()


def ask_service(coords: DataFrame, client_factory: Callable[[float], Lookup], max_in_flight: int = 10,
                timeout_s: float = 3.0) -> DataFrame:
    """The service's replies for ``coords``; the client returns a reply's body, or None unless the status is 200."""
    asked = enrich_with_lookup(coords, "coord_key", "body", client_factory, max_in_flight, timeout_s)
    return asked.where("body is not null").withColumn("http_status", F.lit(200))


def enrich_with_replies(records: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the province to each record from stored service replies.

    Returns ``(enriched, quarantine)``.  Records whose value is NULL or has
    fewer than five fields go to the quarantine.  Every other record gives
    exactly one row; a coordinate without a usable reply gives a NULL
    province and keeps the row (left join).  Replies are reduced to
    ``(coord_key, province)`` before the join, and Spark broadcasts them only
    when their measured size is under the broadcast threshold.
    """
    parts = split_fields("value", ",")
    short = F.col("value").isNull() | (F.size(parts) < 5)
    quarantine = records.where(short).select("topic", "kafka_partition", "kafka_offset", "value")
    good = records.where(~short).select(
        "kafka_partition", "kafka_offset",
        field(parts, 1).alias("id"), field(parts, 2).alias("name"), field(parts, 3).alias("date"),
        F.concat_ws(",", field(parts, 4), field(parts, 5)).alias("_coord"))
    provinces = replies.select(F.col("coord_key").alias("_coord"),
                               province_of_reply(F.col("http_status"), F.col("body")).alias("province"))
    enriched = (good.join(provinces, "_coord", "left")
                .select("kafka_partition", "kafka_offset", "id", "name", "date", "province"))
    return enriched, quarantine


def location_province_enrichment(spark: SparkSession, folder: str,
                                 quarantine: str | None = None) -> DataFrame:
    """Each location message with its province (NULL when the lookup fails).

    Short or NULL values are written to a quarantine folder.
    """
    enriched, rejects = enrich_with_replies(location_log(spark, folder),
                                            load(spark, folder, "geocode_replies"))
    rejects.write.mode("errorifexists").parquet(quarantine or work_dir(spark, "location-quarantine"))
    return enriched


def province_daily(enriched: DataFrame) -> DataFrame:
    """Messages and distinct devices per province and day (NULLs are groups)."""
    head = F.substring("date", 1, 10)
    day = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))
    return (enriched.groupBy("province", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("id").alias("devices")))


def province_daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Location messages and distinct devices per province and day."""
    enriched, _ = enrich_with_replies(location_log(spark, folder), load(spark, folder, "geocode_replies"))
    return province_daily(enriched)


def latest_positions(records: DataFrame) -> DataFrame:
    """Latest reported position per device id (exact text).

    Latest by the reported time, then ``kafka_time``, then partition and
    offset.  One partial maximum per task, then one row per device.
    """
    parts = split_fields("value", ",")
    third = field(parts, 3)
    reported = F.when(third.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                      F.try_to_timestamp(third, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"))
    rows = (records.where(F.size(parts) >= 5)
            .select(field(parts, 1).alias("id"), reported.alias("reported_at"), "kafka_time",
                    "kafka_partition", "kafka_offset",
                    field(parts, 4).alias("longitude"), field(parts, 5).alias("latitude"))
            .where(F.col("reported_at").isNotNull()))
    latest = F.max(F.struct("reported_at", "kafka_time", "kafka_partition", "kafka_offset",
                            "longitude", "latitude")).alias("_l")
    return rows.groupBy("id").agg(latest).select(
        "id", F.col("_l.reported_at").alias("reported_at"),
        F.col("_l.longitude").alias("longitude"), F.col("_l.latitude").alias("latitude"))


def device_latest_position(spark: SparkSession, folder: str) -> DataFrame:
    """Latest coordinates of each device, the feed read as a table versioned by device id."""
    return latest_positions(location_log(spark, folder))


def _slice_width(widest: int) -> int:
    """The slices' width, given the ``widest`` whose messages of the busiest device one task can take.

    A day at most, or longer while that device fills only a thousandth of it: what goes on in
    the next slice must be joined up again, which costs most when devices seldom report.
    """
    return max(min(widest, DAY_US), widest // 1000)


def province_stays(records: DataFrame, replies: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Each device's location reports merged into unbroken stays in one province.

    A message sent again counts once, as first sent.  Reports without a valid time or a
    province are left out and do not break a stay.  ``bucket_us`` cuts a device's history
    into slices for separate tasks; by default it comes from the data.
    """
    parts = split_fields("value", ",")
    whole, device, date = F.size(parts) >= 5, field(parts, 1).alias("id"), field(parts, 3)
    at = F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), date.try_cast("timestamp_ntz")).alias("at")
    # Slices are sized by all messages with a time: leaving out repeats and unknown places first would take two more shuffles.
    timed = records.where(whole).select(device, at).where("at is not null")
    width = bucket_us or _slice_width(choose_bucket_width(timed, ["id"], epoch_us_of("at"), max_width=1000 * YEAR_US))

    sent = F.struct("kafka_time", "topic", "kafka_partition", "kafka_offset")
    once = records.groupBy("value").agg(F.min(sent).alias("sent"))
    reports = once.where(whole).select(device, F.concat_ws(",", field(parts, 4), field(parts, 5)).alias("_coord"), "sent", at)
    provinces = replies.select(F.col("coord_key").alias("_coord"),
                               province_of_reply(F.col("http_status"), F.col("body")).alias("province"))
    placed = reports.where("at is not null").join(provinces.where("province <> '[]'"), "_coord")
    # Never null, so joining on the slice filters neither side, and Spark shuffles the reports once for both.
    slices = F.coalesce(F.floor(epoch_us_of("at") / width), F.lit(0))
    stays = unbroken_runs(placed, "id", "province", "at", ["sent"], slices)
    return stays.select("id", F.col("run_no").alias("stay_no"), "province", F.col("begins").alias("entered_at"),
                        F.col("ends").alias("last_seen"), F.col("rows").alias("reports"))


def device_province_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Movement history of each device."""
    return province_stays(location_log(spark, folder), load(spark, folder, "geocode_replies"))


LOCATION_FEED_DECODE_SQL = "SELECT topic, kafka_partition, kafka_offset, value AS line FROM location_log"

LOCATION_LINE_SPLIT_SQL = """
WITH p AS (SELECT kafka_partition, kafka_offset, string_split(value, ',') AS f FROM location_log)
SELECT kafka_partition, kafka_offset, f[1] AS id, f[2] AS name, f[3] AS date, f[4] AS longitude,
  f[5] AS latitude
FROM p
"""

GEOCODE_PROVINCE_EXTRACT_SQL = """
SELECT coord_key,
  CASE WHEN http_status = 200 AND json_valid(body)
        AND json_type(body, '$.regeocode') = 'OBJECT'
        AND len(json_keys(json_extract(body, '$.regeocode'))) > 0
       THEN CASE WHEN json_type(body, '$.regeocode.addressComponent.province') = 'VARCHAR'
                 THEN json_extract_string(body, '$.regeocode.addressComponent.province')
                 WHEN json_type(body, '$.regeocode.addressComponent.province') = 'NULL' THEN NULL
                 ELSE CAST(json_extract(body, '$.regeocode.addressComponent.province') AS VARCHAR) END
  END AS province
FROM geocode_replies
"""

LOCATION_PROVINCE_ENRICHMENT_SQL = f"""
WITH p AS (SELECT kafka_partition, kafka_offset, string_split(value, ',') AS f FROM location_log
           WHERE value IS NOT NULL),
g AS ({GEOCODE_PROVINCE_EXTRACT_SQL})
SELECT p.kafka_partition, p.kafka_offset, f[1] AS id, f[2] AS name, f[3] AS date, g.province
FROM p LEFT JOIN g ON g.coord_key = f[4] || ',' || f[5]
WHERE len(f) >= 5
"""

PROVINCE_DAILY_DEVICES_SQL = f"""
SELECT province,
  CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
  count(*) AS messages, count(DISTINCT id) AS devices
FROM ({LOCATION_PROVINCE_ENRICHMENT_SQL}) GROUP BY ALL
"""

DEVICE_LATEST_POSITION_SQL = """
WITH p AS (
  SELECT kafka_partition, kafka_offset, kafka_time, string_split(value, ',') AS f FROM location_log
), t AS (
  SELECT f[1] AS id, TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') AS reported_at, f[4] AS longitude,
    f[5] AS latitude, kafka_time, kafka_partition, kafka_offset
  FROM p WHERE len(f) >= 5 AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT id, arg_max(reported_at, (reported_at, kafka_time, kafka_partition, kafka_offset)) AS reported_at,
  arg_max(longitude, (reported_at, kafka_time, kafka_partition, kafka_offset)) AS longitude,
  arg_max(latitude, (reported_at, kafka_time, kafka_partition, kafka_offset)) AS latitude
FROM t WHERE reported_at IS NOT NULL GROUP BY id
"""

DEVICE_PROVINCE_STAYS_SQL = f"""
WITH l AS (
  SELECT value, min((kafka_time, topic, kafka_partition, kafka_offset)) AS sent FROM location_log
  WHERE value IS NOT NULL GROUP BY value
), p AS (SELECT sent, string_split(value, ',') AS f FROM l),
g AS ({GEOCODE_PROVINCE_EXTRACT_SQL}),
r AS (
  SELECT f[1] AS id, TRY_CAST(f[3] AS TIMESTAMP) AS t, sent, g.province
  FROM p JOIN g ON g.coord_key = f[4] || ',' || f[5]
  WHERE len(f) >= 5 AND g.province <> '[]' AND TRY_CAST(f[3] AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
), c AS (
  SELECT *, lag(province) OVER w IS DISTINCT FROM province AS moved FROM r WINDOW w AS (PARTITION BY id ORDER BY t, sent)
), n AS (SELECT *, sum(CAST(moved AS INT)) OVER (PARTITION BY id ORDER BY t, sent) AS stay_no FROM c)
SELECT id, CAST(stay_no AS BIGINT) AS stay_no, any_value(province) AS province, min(t) AS entered_at, max(t) AS last_seen,
  count(*) AS reports
FROM n GROUP BY id, stay_no
"""

import json

from pyspark.sql import functions as F

from rill.functions.json import parse
from rill.plans.locations import enrich_with_replies, latest_positions, province_of_reply, split_location


def test_province_rules(spark):
    # Made-up service replies, one per rule.
    replies = [
        (1, 200, '{"regeocode": {"addressComponent": {"province": "North Vale"}}}', "North Vale"),
        (2, 200, '{"regeocode": {"addressComponent": {"province": "\\u6c5f\\u82cf"}}}', "江苏"),
        (3, 200, '{"regeocode": {"addressComponent": {"province": []}}}', "[]"),
        (4, 200, '{"regeocode": []}', None),
        (5, 200, '{"regeocode": {}}', None),
        (6, 200, '{"regeocode": {"formatted_address": "open sea"}}', None),
        (7, 200, '{"regeocode": {"addressComponent": {"prov', None),
        (8, 500, '{"regeocode": {"addressComponent": {"province": "X"}}}', None),
        (9, 200, '{"status": "0"}', None),
        (10, 200, '{"regeocode": {"addressComponent": {"province": {"a": [1, 2]}}}}', '{"a":[1,2]}'),
    ]
    df = spark.createDataFrame(replies, "id int, status int, body string, want string")
    got = df.select("id", "want", province_of_reply(F.col("status"), F.col("body")).alias("p")).collect()
    assert all(r.p == r.want for r in got), [(r.id, r.p, r.want) for r in got if r.p != r.want]


def test_enrichment_keeps_rows_and_quarantines_short_values(spark):
    # Made-up queue records and service replies.
    records = [("t", 0, 1, "d-51,Odile,2026-03-09 06:12:44,18.068581,59.329323"),
               ("t", 0, 2, "d-52,Tomas,2026-03-09 06:15:01,1.0,2.0"),
               ("t", 0, 3, "d-53,Ines,2026-03-09"),
               ("t", 0, 4, None),
               ("t", 1, 1, "d-51,Odile,2026-03-09 06:12:44,18.068581,59.329323,extra")]
    replies = [("18.068581,59.329323", 200, '{"regeocode": {"addressComponent": {"province": "P"}}}')]
    r = spark.createDataFrame(records, "topic string, kafka_partition int, kafka_offset long, value string")
    g = spark.createDataFrame(replies, "coord_key string, http_status int, body string")
    enriched, quarantine = enrich_with_replies(r, g)
    assert sorted((x.kafka_partition, x.kafka_offset, x.province) for x in enriched.collect()) == [
        (0, 1, "P"), (0, 2, None), (1, 1, "P")]
    assert sorted(x.kafka_offset for x in quarantine.collect()) == [3, 4]
    split = {(x.kafka_partition, x.kafka_offset): tuple(x)[2:] for x in split_location(r).collect()}
    assert split[(0, 3)] == ("d-53", "Ines", "2026-03-09", None, None)
    assert split[(0, 4)] == (None, None, None, None, None)


def test_latest_position_per_device(spark):
    rows = [("t", 0, 1, "d1,a,2026-03-02 10:00:00,1,2", "2026-03-02 10:00:05"),
            ("t", 1, 1, "d1,a,2026-03-02 11:00:00,3,4", "2026-03-02 11:00:05"),
            ("t", 2, 9, "d1,a,2026-03-02 11:00:00,5,6", "2026-03-02 11:00:05"),
            ("t", 0, 2, "d1,a,2026-03-02 12:00:00", "2026-03-02 12:00:05"),
            ("t", 0, 3, "d2,b,not a time,7,8", "2026-03-02 12:00:05")]
    df = (spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string, k string")
          .withColumn("kafka_time", F.col("k").cast("timestamp_ntz")))
    got = [tuple(r) for r in latest_positions(df).collect()]
    assert len(got) == 1 and got[0][0] == "d1" and got[0][2:] == ("5", "6")


def test_validity(spark):
    cases = {'{"a":1}': True, '{"a":1} x': False, '{"a":1},{"b":2}': False, '{"a":1,"a":2}': True, "": False, "[1, 2]": True,
             '{"a":1}] x': False}
    df = spark.createDataFrame([(t, ok) for t, ok in cases.items()], "t string, ok boolean")
    assert df.where(parse("t").isNotNull() != F.col("ok")).count() == 0

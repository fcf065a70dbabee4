import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from rill.operators.stays import unbroken_runs
from rill.plans import locations
from rill.plans.locations import province_stays
from rill.streaming.jobs import LOCATION_RECORD_SCHEMA


def test_runs_equal_a_walk_over_each_key(spark):
    rng = random.Random(3)
    # One key holds most rows; times tie, and values repeat across the borders of slices.
    rows = [(rng.choice(["hot"] * 5 + ["a", None]), rng.choice(["x", "x", "x", "y", None]), rng.randrange(300), i) for i in range(900)]
    want = []
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: r[2:])
        for n, (value, run) in enumerate(itertools.groupby(mine, key=lambda r: r[1])):
            run = list(run)
            want.append((key, n + 1, value, run[0][2], run[-1][2], len(run)))
    df = spark.createDataFrame(rows, "device string, place string, t bigint, n bigint").repartition(5)
    for width in (1, 7, 1_000):
        got = unbroken_runs(df, "device", "place", "t", ["n"], F.floor(F.col("t") / width))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert unbroken_runs(df.limit(0), "device", "place", "t", ["n"], F.col("t")).count() == 0


def test_a_message_sent_again_changes_no_stay(spark):
    at = dt.datetime(2026, 3, 2)
    lines = ["7,ann,2026-03-02 08:00:00,1.0,2.0", "7,ann,2026-03-02 09:00:00,1.0,2.0", "7,ann,2026-03-02 10:00:00,3.0,4.0",
             "7,ann,2026-03-02 11:00:00,9.0,9.0", "7,ann,2026-02-30 11:30:00,1.0,2.0", "7,ann,2026-03-02 12:00:00,3.0,4.0", None, "7,ann"]
    sent = [*lines, lines[0]]  # the last one comes again, hours later
    records = spark.createDataFrame([("t", 0, i, None, line, at + dt.timedelta(hours=i)) for i, line in enumerate(sent)],
                                    "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, kafka_time timestamp_ntz")
    body = '{"regeocode": {"addressComponent": {"province": "%s"}}}'
    replies = spark.createDataFrame([("1.0,2.0", 200, body % "Hubei"), ("3.0,4.0", 200, body % "Hunan"),
                                     ("9.0,9.0", 200, body.replace('"%s"', "[]"))], "coord_key string, http_status int, body string")
    assert sorted(map(tuple, province_stays(records, replies).collect())) == [
        ("7", 1, "Hubei", at.replace(hour=8), at.replace(hour=9), 2), ("7", 2, "Hunan", at.replace(hour=10), at.replace(hour=12), 2)]


def test_reports_are_shuffled_once_for_both_steps_that_read_them(spark):
    records = spark.createDataFrame([("t", 0, 0, None, "7,ann,2026-03-02 08:00:00,1.0,2.0", dt.datetime(2026, 3, 2))], LOCATION_RECORD_SCHEMA)
    replies = spark.createDataFrame([("1.0,2.0", 200, '{"regeocode": {"addressComponent": {"province": "Hubei"}}}')],
                                    "coord_key string, http_status int, body string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan names reused shuffles before it runs
    try:
        plan = province_stays(records, replies)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Exchange hashpartitioning(value#") == 1 and "ReusedExchange" in plan


def test_odd_messages_leave_no_stay(spark):
    at = dt.datetime(2026, 3, 2)
    # Made-up messages: only the device with an empty id has a valid time and a province; its message comes twice.
    lines = [None, "", "7,ann,never,1.0,2.0", ",,2026-03-02 08:00:00,1.0,2.0", ",,2026-03-02 08:00:00,1.0,2.0", "7,ann,2026-03-02 08:00:00,5,5"]
    records = spark.createDataFrame([("t", 0, i, None, line, at) for i, line in enumerate(lines)], LOCATION_RECORD_SCHEMA)
    replies = spark.createDataFrame([("1.0,2.0", 200, '{"regeocode": {"addressComponent": {"province": "Hubei"}}}'), ("5,5", 500, "")],
                                    "coord_key string, http_status int, body string")
    assert [tuple(r) for r in province_stays(records, replies).collect()] == [("", 1, "Hubei", at.replace(hour=8), at.replace(hour=8), 1)]
    assert province_stays(records.limit(1), replies).count() == 0


@pytest.mark.parametrize(("an_hour", "slices"), [(1, {1, 2}), (5_000, {20})])
def test_only_busy_devices_are_cut_by_the_day(spark, monkeypatch, an_hour, slices):
    cut = []

    def runs(rows, key, value, time, ties, bucket):
        cut.append(rows.select(bucket).distinct().count())
        return unbroken_runs(rows, key, value, time, ties, bucket)

    monkeypatch.setattr(locations, "unbroken_runs", runs)
    # Made-up messages: on each of 20 days one device reports for an hour, always from the same place.
    records = spark.range(20 * an_hour).selectExpr(
        "'t' AS topic", "0 AS kafka_partition", "id AS kafka_offset", "timestamp_ntz '2026-04-01 00:00:00' AS kafka_time",
        "format_string('7,ann,2026-03-%02d 08:%02d:00,1.0,2.0,%d', 1 + id % 20, id div 20 % 60, id) AS value")
    replies = spark.createDataFrame([("1.0,2.0", 200, '{"regeocode": {"addressComponent": {"province": "Hubei"}}}')],
                                    "coord_key string, http_status int, body string")
    stays = locations.province_stays(records, replies).collect()
    assert [(r.stay_no, r.entered_at.day, r.last_seen.day, r.reports) for r in stays] == [(1, 1, 20, 20 * an_hour)]
    assert cut[0] in slices

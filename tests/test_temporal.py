import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rill.operators.temporal import as_of_join, snapshot_as_of


def _brute(probes, versions):
    out = []
    for pid, pk, pt in probes:
        if pk is None:
            continue
        cands = [v for v in versions if v[1] == pk and v[2] <= pt]
        if not cands:
            continue
        best = max(cands, key=lambda v: (v[2], v[0]))
        out.append((pid, pk, pt, best[0], best[3]))
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket_us", [1, 7, 50, 10_000])
def test_as_of_join_matches_brute_force(spark, bucket_us):
    rnd = random.Random(bucket_us)
    versions = [(i, rnd.choice(["A", "B", "C"]), rnd.randint(0, 100), rnd.choice([None, 1, 2, 3]))
                for i in range(60)]
    probes = [(1000 + i, rnd.choice(["A", "B", "D", None]), rnd.randint(-5, 110)) for i in range(200)]
    p = spark.createDataFrame(probes, "pid long, pk string, pt long")
    v = spark.createDataFrame(versions, "seq long, vk string, vt long, val long")
    got = as_of_join(p, v, F.col("pk"), F.col("pt"), F.col("vk"), F.col("vt"), F.col("seq"),
                     ["seq", "val"], bucket_us=bucket_us)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute(probes, versions)


def test_probe_before_the_first_version_has_no_match(spark):
    # Made-up fares of two lines; the later fare of the ferry starts at minute 30.
    fares = [(11, "ferry", 7, 0), (12, "tram", 3, 20), (13, "ferry", 9, 30)]
    trips = [(1, "ferry", 29), (2, "ferry", 30), (3, "tram", 19), (4, "tram", 500)]
    p = spark.createDataFrame(trips, "trip long, line string, t long")
    v = spark.createDataFrame(fares, "fare_id long, fare_line string, fare long, since long")
    got = as_of_join(p, v, F.col("line"), F.col("t"), F.col("fare_line"), F.col("since"), F.col("fare_id"),
                     ["fare"], bucket_us=3)
    assert {r.trip: r.fare for r in got.collect()} == {1: 7, 2: 9, 4: 3}


def test_snapshot_uses_latest_version_even_when_null(spark):
    t = dt.datetime
    rows = [(1, "Euro", 100, t(2026, 3, 1)), (2, "Euro", None, t(2026, 3, 10)), (3, "Euro", 120, t(2026, 3, 20)),
            (4, "Yen", 3, t(2026, 3, 5)), (5, "Yen", 4, t(2026, 3, 5)), (6, "Won", 9, t(2026, 4, 1))]
    df = spark.createDataFrame(rows, "rate_id long, r_currency string, r_rate long, rate_time timestamp_ntz")
    at = F.lit("2026-03-16 00:00:00").cast("timestamp_ntz")
    got = {tuple(r) for r in snapshot_as_of(df, "r_currency", "rate_time", "rate_id", at, ["r_rate"])
           .select("r_currency", "rate_id", "r_rate").collect()}
    assert got == {("Euro", 2, None), ("Yen", 5, 4)}


def test_conversion_with_sized_buckets_matches_fixed(spark, sf001):
    from rill.plans.rates import convert_orders
    o = spark.read.parquet(f"{sf001}/order_events.parquet")
    r = spark.read.parquet(f"{sf001}/currency_rates.parquet")
    fixed = sorted(tuple(x) for x in convert_orders(o, r, "event").select("order_id", "rate_id").collect())
    sized = sorted(tuple(x) for x in convert_orders(o, r, "event", bucket_seconds=None)
                   .select("order_id", "rate_id").collect())
    assert fixed == sized and len(fixed) > 0

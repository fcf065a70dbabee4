import time

from rill.operators.enrich import enrich_with_lookup, look_up_all
from rill.sources.generated import rate_rows


def test_every_row_kept_failures_null(spark):
    def fake_geocoder(timeout_s):
        """An in-process stand-in for a reverse-geocoding client (made up for the test)."""
        def lookup(key):
            time.sleep(0.01)
            if key.startswith("slow"):
                time.sleep(2)
            if key.startswith("bad"):
                raise ConnectionError("service unavailable")
            return None if key.startswith("none") else f"P-{key}"
        return lookup

    keys = [f"k{i % 30}" for i in range(120)] + ["bad1", "none1", "slow1", None]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, coord string").repartition(3)
    out = enrich_with_lookup(df, "coord", "province", fake_geocoder, max_in_flight=4, timeout_s=0.5)
    got = {r.id: r.province for r in out.collect()}
    assert len(got) == len(keys)
    for i, k in enumerate(keys):
        assert got[i] == (f"P-{k}" if k and k.startswith("k") else None)


def test_expired_calls_free_their_place():
    started = time.monotonic()
    found = look_up_all(lambda key: time.sleep(3600), ["a", "b", "c", "d", "a"], max_in_flight=2, timeout_s=0.2)
    assert found == dict.fromkeys("abcd") and time.monotonic() - started < 2


def test_generated_rows_are_bounded_and_repeatable(spark):
    a = rate_rows(spark, 100, 1, 100, stream=False, rows=1000).select("userid").collect()
    b = rate_rows(spark, 100, 1, 100, stream=False, rows=1000).select("userid").collect()
    assert a == b and all(1 <= r.userid <= 100 for r in a) and len({r.userid for r in a}) > 50

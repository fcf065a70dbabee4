import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rill.operators.lateness import late_rows
from rill.operators.rolling import rolling_key_count
from rill.operators.running import running_aggregates


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        t = rnd.randint(0, 5000)
        v = None if rnd.random() < 0.1 else rnd.randint(-20, 50)
        out.append((i, key, t, v))
    return out


@pytest.fixture
def df(spark):
    return spark.createDataFrame(_rows(), "id long, k string, t long, v long")


def _brute(rows, kind, include, frame):
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"])
    res = {}
    for _, r in pdf.iterrows():
        same = pdf[pdf["k"].isna()] if pd.isna(r["k"]) else pdf[pdf["k"] == r["k"]]
        if frame == "rows":
            before = same[(same["t"] < r["t"]) | ((same["t"] == r["t"]) & (same["id"] < r["id"]))]
        else:
            before = same[same["t"] < r["t"]]
        if include:
            before = pd.concat([before, pdf[pdf["id"] == r["id"]]]) if frame == "rows" else same[same["t"] <= r["t"]]
        vals = before["v"].dropna()
        if kind == "count":
            res[r["id"]] = len(vals)
        elif kind == "sum":
            res[r["id"]] = int(vals.sum()) if len(vals) else None
        else:
            res[r["id"]] = int(vals.max()) if len(vals) else None
    return res


@pytest.mark.parametrize("kind", ["count", "sum", "max"])
@pytest.mark.parametrize("include", [True, False])
@pytest.mark.parametrize("frame", ["rows", "range"])
@pytest.mark.parametrize("width", [1, 250, 100000])
def test_running_matches_brute_force(df, kind, include, frame, width):
    order = ["t", "id"] if frame == "rows" else ["t"]
    out = running_aggregates(df, [("r", kind, "v", include)], ["k"], order,
                             bucket=F.floor(F.col("t") / width), frame=frame)
    got = {r.id: r.r for r in out.collect()}
    assert got == _brute(_rows(), kind, include, frame)


def test_rolling_count_matches_window(spark):
    rows = [(f"f{i % 3}", i, k, t) for i, (k, t) in enumerate(
        [("a", 5), ("a", 5), ("a", 1), (None, 3), ("a", 9), ("B", 2), (None, 4), ("a", 7), ("a", 100000)])]
    df = spark.createDataFrame(rows, "file_name string, line_no int, a string, rowtime long")
    got = {r.line_no: r.rolling_count for r in rolling_key_count(
        df, "a", ["rowtime", "file_name", "line_no"], "rowtime", bucket_ms=3).collect()}
    df.createOrReplaceTempView("roll")
    want = {r.line_no: r.c for r in df.sparkSession.sql(
        "SELECT line_no, count(a) OVER (PARTITION BY a ORDER BY rowtime, file_name, line_no "
        "ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c FROM roll").collect()}
    assert got == want


def test_late_rows_against_brute_force(spark):
    rnd = random.Random(3)
    base = pd.Timestamp("2026-03-02")
    rows = []
    for i in range(300):
        arr = base + pd.Timedelta(seconds=rnd.randint(0, 600), microseconds=rnd.choice([0, 1, 5]))
        ev = int(arr.value // 1_000_000) - rnd.choice([0, 1000, 2000, 30000, 200000])
        rows.append((i, ev, arr.to_pydatetime()))
    df = spark.createDataFrame(rows, "id long, rowtime long, arrival_time timestamp_ntz")
    got = {(r.id, r.watermark_ms, r.lateness_ms) for r in
           late_rows(df, "rowtime", "arrival_time", 10_000, bucket_seconds=37).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "rowtime", "arrival"])
    want = set()
    for _, r in pdf.iterrows():
        earlier = pdf[pdf["arrival"] < r["arrival"]]
        if len(earlier):
            wm = int(earlier["rowtime"].max()) - 10_000
            if r["rowtime"] < wm:
                want.add((r["id"], wm, wm - r["rowtime"]))
    assert got == want and len(want) > 0


def test_bucket_width_shrinks_for_hot_keys(spark):
    from rill.operators.running import choose_bucket_width
    even = spark.range(10_000).select((F.col("id") % 100).alias("k"), (F.col("id") * 3_600_000).alias("t"))
    hot = spark.range(10_000).select(F.lit(1).alias("k"), (F.col("id") * 360).alias("t"))
    w_even = choose_bucket_width(even, ["k"], F.col("t"), target_rows=100, probe_width=3_600_000_000)
    w_hot = choose_bucket_width(hot, ["k"], F.col("t"), target_rows=100, probe_width=3_600_000_000)
    assert w_hot < w_even
    assert w_hot == 36_000_000

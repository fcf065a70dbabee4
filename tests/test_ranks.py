import random

from rill.operators import ranks
from rill.operators.ranks import exact_percentiles


def test_percentiles_are_values_at_their_rank(spark, monkeypatch):
    monkeypatch.setattr(ranks, "RANGE", 10)
    rng = random.Random(4)
    rows = [(rng.choice(["big"] * 8 + ["small", None]), rng.choice([None, -5, 0, 3, *range(-90, 90)])) for _ in range(2_000)]
    rows.append(("none", None))
    want = []
    for key in {k for k, v in rows if v is not None}:
        values = sorted(v for k, v in rows if k == key and v is not None)
        at = [min(v for v in values if sum(x <= v for x in values) * 100 >= p * len(values)) for p in (50, 95, 100)]
        want.append((key, len(values), *at, values[-1]))
    got = exact_percentiles(spark.createDataFrame(rows, "team string, took bigint"), ["team"], "took", {"mid": 50, "high": 95, "all": 100})
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)

import pytest

from rill.sinks.files import conform_to
from rill.sources.values import register_view, values_table


def test_values_widen_and_conform(spark):
    wide = values_table(spark, [(1, "ABC"), (2 ** 40, "ABCDE")], ["id", "name"])
    assert dict(wide.dtypes)["id"] == "bigint"
    with pytest.raises(Exception, match="does not fit"):
        conform_to(wide, "id INT, name STRING").collect()
    t = values_table(spark, [(1, "ABC"), (2, "ABCDE")], ["id", "name"])
    c = conform_to(t, "id DECIMAL(10,2), name STRING")
    assert [(str(r.id), r.name) for r in c.collect()] == [("1.00", "ABC"), ("2.00", "ABCDE")]


def test_named_view_filter_swap(spark):
    df = spark.createDataFrame([(1, "hello"), (2, "ana"), (3, "no")], "a long, b string")
    register_view(df, "pairs", ["f0", "f1"])
    got = spark.sql("SELECT true AS is_add, f1, f0 FROM pairs WHERE f0 <> 3").collect()
    assert [tuple(r) for r in got] == [(True, "hello", 1), (True, "ana", 2)]

from rill.operators import sequences
from rill.operators.sequences import sequence_twins


def test_twins_have_equal_texts_in_equal_order(spark, monkeypatch):
    files = {"b": "xyz", "a": "xyz", "c": "xzy", "d": "xy", "e": "xyzz", "f": ["x", None], "g": ["x", None], "h": "xyz"}
    rows = [(name, 7 * i + ord(name), text) for name, texts in files.items() for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "file string, line bigint, body string")
    want = [("b", "a"), ("g", "f"), ("h", "a")]
    assert sorted(map(tuple, sequence_twins(df, "file", "line", "body").collect())) == want
    monkeypatch.setattr(sequences, "SLICE", 5)
    assert sorted(map(tuple, sequence_twins(df, "file", "line", "body").collect())) == want
    assert sequence_twins(df.limit(0), "file", "line", "body").count() == 0

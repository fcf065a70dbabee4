import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, simhash string, gram int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source), with two more columns whose names operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, g, s, len(t or ""), "own", 7) for i, t, g, s in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Nulls in every column, an empty and a long text, and repeated rows; all made up for the tests."""
    long = " ".join(f"word{i % 977} the river{i % 31} of" for i in range(9_000))
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, long, "en", "a"), (4, "the cat sat on the mat", "en", "b"),
            (4, "the cat sat on the mat", "en", "b"), (5, "Ünïcödé 你好 \U0001f600", None, "c"), (6, "\n \t", "en", None)]
    return make_docs(rows)

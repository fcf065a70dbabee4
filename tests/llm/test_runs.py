import hashlib
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from rill.llm.runs import all_runs, collapse_runs, find_runs, lyndon_lengths, run_report


def _smallest_period(word):
    return next(p for p in range(1, len(word) + 1) if word[p:] == word[:-p])


def _every_run(word):
    """Try every stretch."""
    runs = set()
    for i in range(len(word)):
        for j in range(i + 2, len(word) + 1):
            p = _smallest_period(word[i:j])
            if (j - i >= 2 * p and (i == 0 or word[i - 1] != word[i - 1 + p])
                    and (j == len(word) or word[j] != word[j - p])):
                runs.add((i, j - i, p))
    return runs


WORDS = st.lists(st.integers(0, 2), max_size=26)


@settings(max_examples=400, deadline=None)
@given(WORDS)
def test_lyndon_lengths(word):
    def is_lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))

    assert lyndon_lengths(word) == [max(k for k in range(1, len(word) - i + 1) if is_lyndon(word[i:i + k]))
                                    for i in range(len(word))]


@settings(max_examples=400, deadline=None)
@given(WORDS)
def test_all_runs(word):
    assert all_runs(word) == _every_run(word)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 7)), max_size=5),
       st.integers(3, 7), st.integers(2, 5))
def test_long_runs_are_found_in_whole_texts(parts, length, exponent):
    word = [w for unit, times in parts for w in unit * times]
    assert find_runs(word, length, exponent) == sorted(
        (r for r in _every_run(word) if r[1] >= max(length, exponent * r[2])), key=lambda r: (r[0], r[2]))


def test_long_text_of_one_run():
    begun = time.monotonic()
    assert find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([i % 977 for i in range(200_000)]) == [(0, 200_000, 977)]
    assert time.monotonic() - begun < 20


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark, make_docs):
    rows = {r["doc_id"]: r for r in run_report(make_docs(
        [(1, "so a b\na b a  b a b. no no no no no no", "en", "a"), (2, None, None, None), (3, "x y", "en", "b")])).collect()}
    assert rows[1][1:] == (1, 9, 6, 1, 6000, digest("9,6,1\n"), digest("so a b a b a b a b. no"))
    assert rows[2][1:] == (0, None, None, None, None, digest(""), digest(""))
    assert rows[3]["collapsed_sha256"] == digest("x y")


def test_odd_rows(odd_docs):
    assert collapse_runs(odd_docs).count() == 7
    assert collapse_runs(odd_docs.limit(0)).count() == 0

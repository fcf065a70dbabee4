import itertools
from collections import Counter

import numpy as np

from rill.llm import quality


def test_repeated_words_equal_a_direct_count():
    rng = np.random.default_rng(3)
    for size in (0, 2, 3, 4, 40, 300):
        words = [b"w%d" % i for i in rng.integers(0, 6, size)]
        windows = [tuple(words[i:i + 3]) for i in range(size - 2)]
        covered = {i + k for (i, w), k in itertools.product(enumerate(windows), range(3)) if windows.count(w) > 1}
        assert quality.repeated_words(words) == len(covered)


def test_measures():
    text = "a# b\n\na# b\néé c|\n  \n  ".encode()
    assert quality.measure(text) == (6, 10, 3, 1, 0)


def _direct(texts, order):
    """Probability of the last byte of every run, level by level, from dictionaries."""
    counts = Counter(t[i:i + order] for t in texts for i in range(len(t) - order + 1))
    levels = [counts]
    for _ in range(order - 1):
        levels.append(Counter(run[1:] for run in levels[-1]))
    lower = {b"": 1 / 256}
    for level in reversed(levels):
        n = [max(1, sum(c == k for c in level.values())) for k in range(1, 5)]
        share = n[0] / (n[0] + 2 * n[1])
        cuts = [1.0, *(min(k, max(0.01, k - (k + 1) * share * n[k] / n[k - 1])) for k in (2, 3))]
        total, left = Counter(), Counter()
        for run, c in level.items():
            total[run[:-1]] += c
            left[run[:-1]] += cuts[min(c, 3) - 1]
        lower = {run: (c - cuts[min(c, 3) - 1] + left[run[:-1]] * lower[run[1:]]) / total[run[:-1]] for run, c in level.items()}
    return lower


def test_perplexity_equals_a_direct_model(make_docs, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_BYTES", 700)  # several blocks
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("ab é."), size)) for size in (0, 3, 5, 6, 7, 200, 300, 900)]
    model = _direct([t.encode() for t in texts], quality.ORDER)
    rows = quality.score(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        data = texts[row["key"]["id"]].encode()
        runs = [data[i:i + quality.ORDER] for i in range(len(data) - quality.ORDER + 1)]
        want = -sum(np.log(model[r]) for r in runs) / max(1, len(runs))
        assert abs(row["log_perplexity"] - want) < 1e-5


def _prose(rng, letters, count):
    words = ["".join(rng.choice(list(letters), rng.integers(3, 9))) for _ in range(300)]
    nexts = {w: rng.choice(words, 3) for w in words}  # a word is followed by one of three others
    texts = []
    for _ in range(count):
        text = [rng.choice(words)]
        while len(text) < 90:
            text.append(rng.choice(nexts[text[-1]]))
        texts.append(text)
    return texts


def test_noise_and_shuffled_words_score_worse_than_prose(make_docs):
    rng = np.random.default_rng(5)
    english, greek = _prose(rng, "abcdefghiklmnoprstu", 150), _prose(rng, "αβγδεζηθικλμνξοπρσ", 150)
    shuffled = rng.permutation(english[0])
    noise = ["".join(rng.choice(list("αβγδεζηθικλμνξοπρσ"), 6)) for _ in range(90)]
    texts = [(t, "en") for t in english] + [(t, "el") for t in greek] + [(shuffled, "en"), (noise, "el")]
    docs = make_docs([(i, " ".join(t), lang, "a") for i, (t, lang) in enumerate(texts)])
    rows = {r["key"]["id"]: r for r in quality.assess(docs).collect()}
    surprise = [rows[i]["log_perplexity"] for i in range(len(texts))]
    assert surprise[300] > max(surprise[:150]) and surprise[301] > max(surprise[150:300])
    assert not rows[301]["kept"] and sum(rows[i]["kept"] for i in range(300)) >= 297
    good = quality.keep_good(docs)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == {i for i, r in rows.items() if r["kept"]}


def test_odd_rows_and_an_empty_table(odd_docs):
    rows = quality.assess(odd_docs).collect()
    assert sorted(r["key"]["id"] for r in rows) == [1, 2, 3, 4, 4, 5, 6]
    assert all(r["base_failed"] and not r["kept"] for r in rows if r["key"]["id"] != 3)
    assert quality.assess(odd_docs.limit(0)).count() == quality.keep_good(odd_docs.limit(0)).count() == 0

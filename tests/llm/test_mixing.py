from collections import defaultdict

import pytest

from rill.llm.mixing import mix, mixed_documents


def fill(sizes, weights):
    """Targets by handing out the excess again and again."""
    most, targets, open_ = {s: 3 * n for s, n in sizes.items()}, {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[t] for t in open_) for s in open_}
        full = {s for s in open_ if share[s] > most[s]}
        targets |= {s: most[s] for s in full} or share
        open_ = open_ - full if full else set()
    return targets


def test_targets_and_taken_words(make_docs):
    rows = [(i, "w " * (i % 7), "en", "abcde"[i % 5] if i % 11 else None) for i in range(200)]
    rows += [(1000 + i, "big " * 90, "en", "a") for i in range(20)]
    found = mix(make_docs(rows)).collect()
    assert found and sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fill(sizes, {s: (1, 2, 3)[i % 3] for i, s in enumerate(ordered)})
    for r in found:
        assert r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) < 1.001 for s in sizes)


def test_odd_rows_and_reruns(odd_docs):
    first, second = (sorted(map(tuple, mix(odd_docs).collect()), key=repr) for _ in range(2))
    assert first == second and len(first) == 7
    assert mixed_documents(odd_docs).columns == odd_docs.columns
    assert mix(odd_docs.limit(0)).count() == 0

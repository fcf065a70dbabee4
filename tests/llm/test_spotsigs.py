import hashlib

import numpy as np

from rill.llm import spotsigs
from rill.llm.spotsigs import compare_with_next, group_similar, pruned_jaccard, signatures


def test_pruning_never_changes_a_similar_pair():
    rng = np.random.default_rng(9)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 40, rng.integers(0, 40))).astype(np.uint32) for _ in range(2))
        both = set(a.tolist()) | set(b.tolist())
        exact = len(set(a.tolist()) & set(b.tolist())) / len(both) if both else 1.0
        assert pruned_jaccard(a, b) == exact
        assert pruned_jaccard(a, b, 0.5) == (exact if exact >= 0.5 else 0.0)


def test_chains_follow_common_words():
    assert len(signatures(b"The river runs. A stone falls")) == 2
    assert len(signatures(b"menu login search")) == 1 and len(signatures(b"")) == 0


def test_every_row_meets_the_next_one(make_docs):
    texts = {i * 3: (f"the river{i} of stone{i} and é{i} " * (i % 9)) or None for i in range(300)}
    found = {r["doc_id"]: r for r in compare_with_next(make_docs([(i, t, "en", "a") for i, t in texts.items()])).collect()}
    order = sorted(texts)
    assert sorted(found) == order
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        own, following = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        edited = (own[:len(own) - half] + following[:half]).encode()
        assert found[i]["edited_sha256"] == hashlib.sha256(edited).hexdigest()
        assert found[i]["near_next"] == pruned_jaccard(signatures(own.encode()), signatures(following.encode()))


def test_odd_rows(odd_docs):
    assert compare_with_next(odd_docs).count() == 7
    assert compare_with_next(odd_docs.limit(0)).count() == 0
    assert compare_with_next(odd_docs.filter("doc_id = 3")).first()["near_next"] == 1.0


def test_similar_texts_are_found_wherever_they_stand(make_docs, odd_docs, monkeypatch):
    monkeypatch.setattr(spotsigs, "SLICE", 5)  # so that groups are compared in several slices
    rng = np.random.default_rng(2)
    texts = []
    for i in range(25):
        words = [f"the w{i}x{k} v{rng.integers(9)}" for k in range(rng.integers(5, 60))]
        for _ in range(rng.integers(1, 12)):
            texts.append(" ".join(w if rng.random() < 0.93 else f"the new{rng.integers(10**6)} v" for w in words))
    texts = [texts[i] for i in rng.permutation(len(texts))] + [texts[0], None, ""]
    sets = [signatures((t or "").encode()) for t in texts]
    wanted = list(range(len(texts)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if pruned_jaccard(a, b) >= 0.8 and wanted[i] != wanted[k]:
                low, high = sorted((wanted[i], wanted[k]))
                wanted = [low if c == high else c for c in wanted]
    found = {r["doc_id"]: r["class_id"] for r in group_similar(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()}
    assert [found[i] for i in range(len(texts))] == wanted and 25 < len(set(wanted)) < len(texts) - 20
    assert group_similar(odd_docs).count() == 7 and group_similar(odd_docs.limit(0)).count() == 0

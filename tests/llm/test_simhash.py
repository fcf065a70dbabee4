import numpy as np
import xxhash

from rill.llm.components import connected_components
from rill.llm.simhash import fingerprint, group_near_duplicates, keep_one_of_each, near_links


def components(values, linked):
    """Smallest reachable value for each value, by plain search."""
    found = {}
    for start in sorted(values):
        stack = [start]
        while stack:
            at = stack.pop()
            if at not in found:
                found[at] = start
                stack += [v for v in values if v not in found and linked(at, v)]
    return found


def test_fingerprint_bits_are_set_by_more_than_half_of_the_shingles():
    for text in ("One two  three four\nfive six", "only two", "a b c"):
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) % (1 << 64) == wanted
    assert fingerprint(b" \n") == 0


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(2)
    values = {0, 1, 7, -1, -(1 << 63)}
    for base in rng.integers(-(1 << 62), 1 << 62, 12).tolist():
        for _ in range(9):
            values.add(base)
            for bit in rng.integers(0, 64, rng.integers(1, 4)).tolist():
                base ^= (1 << bit) if bit < 63 else -(1 << 63)
    links = near_links(spark.createDataFrame([(v,) for v in values], "simhash bigint"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    near = components(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == near


def test_long_chains_and_no_edges(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (100, 101)]
    rows = connected_components(spark.createDataFrame(edges, "low bigint, high bigint")).collect()
    assert {r["node"]: r["component"] for r in rows} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "low bigint, high bigint")).count() == 0


def test_odd_rows(odd_docs):
    groups = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(odd_docs).collect()}
    assert groups == {1: 1, 2: 1, 6: 1, 3: 3, 4: 4, 5: 5}  # texts without words are copies of each other
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5]

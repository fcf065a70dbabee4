"""Find passages that repeat the same words over and over, and cut them to one period.

A run is a stretch of words with period p that no neighbour extends.  Every run holds
a Lyndon word of length p that is, at its place, the longest one under some order of
the words or under the reverse of that order.  So two arrays of longest Lyndon words
name all candidates, and extending each to both sides, as far as words p apart are
equal, gives the runs.

The arrays come from the grouping phase of Baier's suffix sorter, which joins each
place to the groups that follow it, from the greatest group down.  It needs linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.corpus import map_texts

#: A run has at least this many words, and this many times its period.
LEAST_LENGTH = 6
LEAST_EXPONENT = 4
Run = tuple[int, int, int]


def lyndon_lengths(symbols: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place.

    A group holds the places that begin with the same Lyndon word, as far as it is
    known; groups are in ascending order of their words.  A group that is taken from
    the top is final.  Its word belongs to the end of the nearest earlier place of a
    lower group, so those places move to new groups just above their old ones.
    """
    places: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(place)
    members = [places[symbol] for symbol in sorted(places)]
    lengths, below = [1] * len(members), list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    group_of = [0] * len(symbols)
    for group, inside in enumerate(members):
        for place in inside:
            group_of[place] = group
    earlier: list[int | None] = [None] * len(symbols)  # nearest earlier place of a lower group
    found = [0] * len(symbols)
    top = len(members) - 1
    while top >= 0:
        joined: dict[int, int] = {}
        for place in members[top]:
            if group_of[place] == top:
                found[place] = lengths[top]
                before = place - 1
                while before >= 0 and (further := earlier[before]) is not None:
                    before = further
                earlier[place] = before
                if before >= 0:
                    joined[before] = joined.get(before, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for place, times in joined.items():
            grown.setdefault((times, group_of[place]), []).append(place)
        for (times, old), moved in sorted(grown.items(), reverse=True):
            new = len(members)
            members.append(moved)
            lengths.append(lengths[old] + times * lengths[top])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in moved:
                group_of[place] = new
        top = below[top]
    return found


def all_runs(symbols: Sequence[int]) -> set[Run]:
    """Every run of at least two periods as ``(start, length, period)``."""
    runs = set()
    for ordered in (symbols, [-s for s in symbols]):
        ends: dict[int, int] = {}  # where the last run of each period ends
        for root, period in enumerate(lyndon_lengths(ordered)):
            if root + period <= ends.get(period, 0):
                continue  # runs of one period share less than a period, so this root is in the last one
            start, end = root, root + period
            while end < len(symbols) and symbols[end] == symbols[end - period]:
                end += 1
            while start and symbols[start - 1] == symbols[start - 1 + period]:
                start -= 1
            if end - start >= 2 * period:
                ends[period] = end
                runs.add((start, end - start, period))
    return runs


def _stretches(symbols: np.ndarray, times: int) -> list[tuple[int, int]]:
    """Where all triples of neighbours occur at least ``times`` times, as ``(start, end)``."""
    pairs = np.unique(symbols[:-1] * len(symbols) + symbols[1:], return_inverse=True)[1]
    _, triples, counts = np.unique(pairs[:-1] * len(symbols) + symbols[2:], return_inverse=True, return_counts=True)
    often = np.concatenate(([False], counts[triples] >= times, [False]))
    edges = np.flatnonzero(often[1:] != often[:-1])
    return [(start, end + 2) for start, end in edges.reshape(-1, 2).tolist()]


def find_runs(words: Sequence[object], least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> list[Run]:
    """Runs of at least ``least_length`` words (3 or more) and ``least_exponent`` periods (2 or more), in order.

    Three neighbours inside such a run occur ``least_exponent - 1`` times in it, or, if it
    repeats a single word, two times less than the run is long.  Only stretches where
    that holds are searched; no run reaches beyond one.
    """
    if len(words) < max(3, least_length):
        return []
    number: dict[object, int] = {}
    symbols = np.array([number.setdefault(w, len(number)) for w in words])
    runs = []
    for start, end in _stretches(symbols, min(least_exponent - 1, max(least_length, least_exponent) - 2)):
        if end - start >= least_length:
            runs += [(start + s, length, p) for s, length, p in all_runs(symbols[start:end].tolist())
                     if length >= max(least_length, least_exponent * p)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence[bytes], runs: Sequence[Run]) -> bytes:
    """The words joined by single spaces, without those that lie in a run behind its first period."""
    if not runs:
        return b" ".join(words)
    covered = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        covered[start + period] += 1
        covered[start + length] -= 1
    return b" ".join([w for w, n in zip(words, np.cumsum(covered).tolist()) if not n])


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, runs, strongest, collapsed`` for every row of ``docs``.

    ``strongest`` is the run with most periods (then the smallest start, then period), null
    without a run.  ``collapsed`` is the text with each run cut to its first period.  Words
    are what ASCII white space separates; a null text has none.
    """

    def named(run: Run) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), run))

    def find(texts: pa.Array) -> dict[str, object]:
        found, strongest, collapsed = [], [], []
        for value in texts.cast(pa.binary()):
            words = (value.as_py() or b"").split()
            runs = find_runs(words)
            found.append([named(run) for run in runs])
            best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
            strongest.append(best and named(best))
            collapsed.append(collapse(words, runs))
        return {"runs": pa.array(found, pa.list_(_RUN)), "strongest": pa.array(strongest, _RUN),
                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}

    run = "struct<start:bigint,length:bigint,period:bigint>"
    return map_texts(docs, key, text, f"runs array<{run}>, strongest {run}, collapsed string", find)


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document: number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.col("strongest")
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

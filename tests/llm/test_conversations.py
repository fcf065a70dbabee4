import hashlib
import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rill.llm import conversations
from rill.llm.conversations import block_edits, chain, cheapest_edits, planned_rows, repair, repair_report

ROWS = st.lists(st.sampled_from(["s-", "u-", "a-", "x-", "ut", "at", "st", "ub", "ad"]), max_size=4)


def _cheapest(initials, faults):
    """Every sequence of edits up to a length that no cheapest one exceeds, in order of cost and letters."""
    found = []
    for length in range(2 * len(initials) + 3):
        for edits in map("".join, itertools.product("DIKR", repeat=length)):
            if length - edits.count("I") != len(initials):
                continue
            roles, cost, row = "", 0, 0
            for letter in edits:
                wanted = "a" if roles.endswith("u") else "u"
                if letter in "KR" and faults[row] in "bd":
                    break
                roles += {"D": "", "I": wanted, "K": initials[row:row + 1], "R": wanted}[letter]
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[letter] + (letter in "KR" and faults[row] == "t")
                row += letter != "I"
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    found.append((cost, edits))
    return min(found)


@settings(max_examples=80, deadline=None)
@given(ROWS)
def test_search_equals_trying_all_edits(rows):
    initials, faults = "".join(r[0] for r in rows), "".join(r[1] for r in rows)
    assert cheapest_edits(initials, faults) == _cheapest(initials, faults)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["s-", "u-", "a-", "ut", "at", "ub"]), max_size=5), min_size=2, max_size=4))
def test_blocks_chain_to_the_search_of_the_whole(blocks):
    parts = [("".join(r[0] for r in b), "".join(r[1] for r in b)) for b in blocks]
    cost, edits, found = chain([block_edits(i, f, False) for i, f in parts])
    assert (cost, edits) == cheapest_edits("".join(i for i, _ in parts), "".join(f for _, f in parts))
    assert edits == "".join(e for _, e in found)
    plans = [p for (i, _), part in zip(parts, found, strict=True) for p in planned_rows(i, *part)]
    assert len(plans) == len(edits) - edits.count("D")


TURNS = "conv_id bigint, turn bigint, role string, text string, block string"


def test_faults_and_repair(spark, monkeypatch):
    # The chats are made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"), (1, 4, "user", "Hello?"),
            (1, 5, "user", "And then"), (1, 6, "assistant", " \n"), (2, None, None, None), (3, 0, "user", "One."),
            (3, 1, "assistant", "Two."), (None, 3, "assistant", "Three."),
            (4, 0, "user", "Four"), (4, 0, "user", "Four"), (4, 1, "assistant", "Five.")]
    turns = spark.createDataFrame([(*r, "own") for r in rows], TURNS)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (9,), (None,), (1,)], "conv_id bigint")
    for size in (64, 2):  # in one block each, and cut into several
        monkeypatch.setattr(conversations, "BLOCK_TURNS", size)
        got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
        text = {1: "system:Be kind.\nuser:Hello?\nassistant:Hi!", 2: "",
                3: "user:One.\nassistant:Two.",
                4: "user:Four\nassistant:Five.", 9: "", None: "user:\nassistant:Three."}
        digest = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in text.items()}
        assert got == {1: (1, 1, 1, 1, 1, 9, "KKKDDD", digest[1]), 2: (0, 1, 0, 0, 0, 3, "D", digest[2]),
                       3: (0, 0, 0, 0, 0, 0, "KK", digest[3]), 4: (0, 0, 1, 1, 1, 4, "KDK", digest[4]),
                       9: (0, 0, 0, 0, 0, 0, "", digest[9]),
                       None: (0, 0, 0, 0, 0, 2, "IK", digest[None])}


def test_empty_table(spark):
    found, repaired = repair(spark.createDataFrame([], TURNS))
    assert found.count() == repaired.count() == 0

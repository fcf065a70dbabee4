"""Find faults in conversations and repair their structure with the cheapest edits.

A sound conversation is empty or has an optional system row and then pairs of a user
row and an assistant row.  Rows are kept, given another role or deleted, and empty rows
are inserted.  Iterative-deepening A* looks for the edits: depth first, in alphabetical
order of the edits' letters, under a cost bound that grows by one, remembering states
that failed.  The first way through is therefore the cheapest, and the first by letter.

Long conversations are cut into blocks of turns, which are searched side by side for
every pair of states at their borders; a fold over the blocks then picks the best chain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.corpus import WHITE_SPACE, map_texts, stored

#: Turn numbers in one block.
BLOCK_TURNS = 64
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: States: nothing yet, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ENDS = (START, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
Found = tuple[int, str]


def cheapest_edits(initials: str, faults: str, begin: int = START, goals: Sequence[int] = ENDS) -> Found | None:
    """Cost and letters of the edits that lead from ``begin`` to a state of ``goals``, or None if none do.

    Each row has the first letter of its role and a fault: ``b`` (blank) and ``d``
    (duplicate) must be deleted, ``t`` (truncated) costs more to keep, ``-`` is sound.
    Letters: Delete, Insert, Keep, Rerole.
    """
    rows = len(initials)
    ahead = [0] * (rows + 1)  # what the faults of the rest cost at least
    for row in reversed(range(rows)):
        ahead[row] = ahead[row + 1] + (DELETE if faults[row] in "bd" else TRUNCATED if faults[row] == "t" else 0)

    def moves(row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        wanted = ASSISTANT if state == USER else USER
        if row < rows:
            yield "D", DELETE, row + 1, state
        yield "I", INSERT, row, wanted
        if row < rows and faults[row] not in "bd":
            extra = TRUNCATED if faults[row] == "t" else 0
            if (state, initials[row]) in NEXT:
                yield "K", extra, row + 1, NEXT[state, initials[row]]
            yield "R", REROLE + extra, row + 1, wanted

    failed: dict[tuple[int, int], int] = {}  # the largest budget that was not enough
    for bound in range(ahead[0], DELETE * rows + 2 * INSERT + 1):
        path, open_states = [], [(0, begin, bound, moves(0, begin))]
        while open_states:
            row, state, left, options = open_states[-1]
            if row == rows and state in goals:
                return bound - left, "".join(path)
            for letter, cost, to_row, to_state in options:
                rest = left - cost
                if rest >= ahead[to_row] and failed.get((to_row, to_state), -1) < rest:
                    path.append(letter)
                    open_states.append((to_row, to_state, rest, moves(to_row, to_state)))
                    break
            else:
                failed[row, state] = left
                open_states.pop()
                if path:
                    path.pop()
    return None


def block_edits(initials: str, faults: str, whole: bool) -> list[dict[str, object]]:
    """The best edits of a block for every pair of border states; one search if it is the whole conversation."""
    if whole:
        cost, edits = cheapest_edits(initials, faults)
        return [{"begin": START, "end": ASSISTANT, "cost": cost, "edits": edits}]
    found = []
    for begin in range(4):
        for end in range(4):
            # Only a conversation that still has no row can stay so or reach a system row.
            if end in (START, SYSTEM) and begin not in (START, end):
                continue
            if best := cheapest_edits(initials, faults, begin, (end,)):
                found.append({"begin": begin, "end": end, "cost": best[0], "edits": best[1]})
    return found


def chain(blocks: Sequence[Sequence[dict[str, object]]]) -> tuple[int, str, list[tuple[int, str]]]:
    """The cheapest chain through all blocks, the first by letter: cost, edits, and for each block its state and edits."""
    best = {START: (0, "")}
    picked: list[dict[int, dict[str, object]]] = []
    for options in blocks:
        reached: dict[int, tuple[int, str]] = {}
        last = {}
        for option in options:
            if option["begin"] in best:
                cost, edits = best[option["begin"]]
                way = (cost + option["cost"], edits + option["edits"])
                if way < reached.get(option["end"], (way[0] + 1, "")):
                    reached[option["end"]], last[option["end"]] = way, option
        best = reached
        picked.append(last)
    (cost, edits), state = min((best[end], end) for end in ENDS if end in best)
    parts = []
    for last in reversed(picked):
        option = last[state]
        state = option["begin"]
        parts.append((state, option["edits"]))
    return cost, edits, parts[::-1]


def planned_rows(initials: str, state: int, edits: str) -> list[dict[str, object]]:
    """The rows that a block's edits leave: their place in the block (from 0, null if new), and a new role, if any."""
    plan, place = [], 0
    for letter in edits:
        wanted = ASSISTANT if state == USER else USER
        if letter == "K":
            plan.append({"place": place, "role": None})
            state = NEXT[state, initials[place]]
        elif letter != "D":
            plan.append({"place": place if letter == "R" else None, "role": "user" if wanted == USER else "assistant"})
            state = wanted
        place += letter != "I"
    return plan


def _with_faults(turns: DataFrame) -> DataFrame:
    """Rows as ``conversation`` (a struct, so that a null id is a key), ``block``, ``turn``, ``role``, ``text`` and ``fault``."""
    rows = turns.select(F.struct("conv_id").alias("conversation"), F.floor(F.col("turn") / BLOCK_TURNS).alias("block"), "turn",
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn"))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    return rows.withColumn("seen", seen).withColumn("fault", F.when(end == "", "b").when(F.col("seen") > 1, "d").when(
        ~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of every conversation, and the repaired rows.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Rows go by
    turn, nulls first, then role and text.  A null role or text counts as one space.
    The first table has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``: missing turn numbers, rows by their first fault, neighbours whose roles
    must not follow each other, and the edits.  The second has ``conv_id, block, rows``
    (role and text), in the order of ``block``, nulls first.
    """
    turn = F.col("turn")
    blocks = stored(_with_faults(turns).groupBy("conversation", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen", "fault"))).alias("rows"),
        F.min(turn).alias("first"), F.max(turn).alias("last"), F.count_distinct(turn).alias("numbers")), "conversation-blocks")

    def letters(of: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform("rows", of), "")

    initial = letters(lambda r: F.rpad(F.substring(r["role"], 1, 1), 1, " "))
    totals = blocks.groupBy("conversation").agg(
        F.count("*").alias("blocks"), (F.max("last") - F.min("first") + 1 - F.sum("numbers")).alias("gaps"))
    lines = blocks.join(totals, "conversation").select(
        F.struct("conversation", "block").alias("key"),
        F.struct(initial.alias("initials"), letters(lambda r: r["fault"]).alias("faults"),
                 (F.col("blocks") == 1).alias("whole")).alias("line"))

    option = "struct<begin:int,end:int,cost:bigint,edits:string>"

    def search(rows: pa.Array) -> dict[str, object]:
        return {"line": rows, "options": pa.array([block_edits(**row) for row in rows.to_pylist()], pa.list_(pa.struct(
            [("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))}

    searched = map_texts(lines, "key", "line", f"line {lines.schema['line'].dataType.simpleString()}, options array<{option}>",
                         search).select("key.*", "line.*", "options")

    def fold(rows: pa.Array) -> dict[str, object]:
        made = []
        for row in rows.to_pylist():
            cost, audit, parts = chain([block["options"] for block in row])
            initials = "".join(block["initials"] for block in row)
            made.append({
                "illegal": sum(initials[i:i + 2] not in LEGAL_PAIRS for i in range(len(initials) - 1)),
                "cost": cost, "audit": audit,
                "plans": [{"block": block["block"], "plan": planned_rows(block["initials"], *part)}
                          for block, part in zip(row, parts, strict=True)]})
        plan = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
        return {"repair": pa.array(made, pa.struct([
            ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
            ("plans", pa.list_(pa.struct([("block", pa.int64()), ("plan", plan)])))]))}

    chains = searched.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("block", "initials", "options"))).alias("line"),
        *(F.sum(F.char_length("faults") - F.char_length(F.replace("faults", F.lit(letter)))).alias(name)
          for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))))
    chains = chains.join(totals, "conversation").select(
        F.struct("conversation", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated").alias("key"), "line")
    plans = "array<struct<block:bigint,plan:array<struct<place:int,role:string>>>>"
    repairs = stored(map_texts(chains, "key", "line", f"repair struct<illegal:bigint,cost:bigint,audit:string,plans:{plans}>",
                               fold).select("key.*", "repair.*"), "conversation-repairs")

    def row_of(p: Column) -> Column:
        old = F.get("rows", p["place"])
        return F.struct(F.coalesce(p["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    planned = repairs.select("conversation", F.inline("plans")).select(F.struct("conversation", "block").alias("key"), "plan")
    repaired = blocks.select(F.struct("conversation", "block").alias("key"), "rows").join(planned, "key").select(
        "key.conversation.conv_id", "key.block", F.transform("plan", row_of).alias("rows"))
    return repairs.drop("plans").select("conversation.*", *repairs.columns[1:-1]), repaired


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired rows for each ``conv_id`` of ``conversations``, with or without rows.

    The digest is taken of ``role:text`` lines, so the text of one conversation must fit into one row.
    """
    found, repaired = repair(turns)
    lines = F.transform("rows", lambda r: F.concat_ws(":", r["role"], r["text"]))
    texts = repaired.groupBy(F.struct("conv_id").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("block", lines.alias("lines")))).alias("parts")).select(
        "key", F.array_join(F.flatten("parts.lines"), "\n").alias("body"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.select(F.struct("conv_id").alias("key")).distinct()
            .join(found.select(F.struct("conv_id").alias("key"), *counts, "audit"), "key", "left").join(texts, "key", "left")
            .select("key.conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce("body", F.lit("")), 256).alias("repaired_sha256")))

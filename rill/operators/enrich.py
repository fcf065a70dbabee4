"""Lookup enrichment against a remote service, with bounded concurrency per task.

Each task opens one client and keeps at most ``max_in_flight`` calls running.  A
call that takes longer than the timeout is given up: its value is NULL and its place
is free for the next call.  The client is told the timeout, so that it can end its
own connections too.

Load on the service is ``max_in_flight`` times the number of running tasks;
task retries repeat lookups, so the lookup must be idempotent.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from queue import Empty, SimpleQueue
from threading import Thread

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Lookup = Callable[[str], "str | None"]


def look_up_all(lookup: Lookup, keys: Iterable[str], max_in_flight: int, timeout_s: float) -> dict[str, str | None]:
    """``lookup(key)`` for every key; None where a call fails or does not end in time."""
    found: dict[str, str | None] = dict.fromkeys(keys)
    todo, deadlines = deque(found), {}
    answers: SimpleQueue = SimpleQueue()

    def call(key: str) -> None:
        try:
            answers.put((key, lookup(key)))
        except Exception:
            answers.put((key, None))

    while todo or deadlines:
        while todo and len(deadlines) < max_in_flight:
            key = todo.popleft()
            deadlines[key] = time.monotonic() + timeout_s
            Thread(target=call, args=(key,), daemon=True).start()  # a call that never ends must not hold the worker
        try:
            key, value = answers.get(timeout=max(0.0, min(deadlines.values()) - time.monotonic()))
            if deadlines.pop(key, None) is not None:
                found[key] = value
        except Empty:
            now = time.monotonic()
            deadlines = {key: end for key, end in deadlines.items() if end > now}
    return found


def enrich_with_lookup(df: DataFrame, key_col: str, out_col: str, client_factory: Callable[[float], Lookup],
                       max_in_flight: int = 10, timeout_s: float = 3.0) -> DataFrame:
    """Add ``out_col`` (STRING) = ``lookup(key)`` to every row of ``df``.

    ``client_factory(timeout_s)`` makes a task's client.  Each distinct key is
    looked up once and joined back, so every row stays; a lookup that fails, times
    out or returns nothing leaves NULL.  For a stream, call this on each micro-batch.
    """
    key_field = T.StructField(key_col, T.StringType())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = client_factory(timeout_s)
        for keys in batches:
            found = look_up_all(lookup, keys[key_col], max_in_flight, timeout_s)
            yield pd.DataFrame({key_col: list(found), out_col: pd.Series(list(found.values()), dtype=object)})

    found = df.select(key_col).dropna().distinct().mapInPandas(
        run, T.StructType([key_field, T.StructField(out_col, T.StringType())]))
    return df.join(found, key_col, "left").select(*df.columns, out_col)

"""JDBC sinks: plain appends and keyed upserts.

Spark's JDBC writer inserts from the executors in batches.  It has no upsert
mode, so :func:`upsert_jdbc` writes the rows to a staging table in parallel
and then merges the staging table into the target with set-based statements.  Rows carry absolute values (totals, not increments), so running
the same merge twice leaves the table unchanged.

Database URLs, drivers and credentials are always supplied by the caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict | None = None) -> None:
    """Append ``df`` to a table with no key, ``batch_size`` rows per round trip."""
    (df.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def merge_statements(target: str, staging: str, keys: Sequence[str], values: Sequence[str],
                     dialect: str = "merge") -> list[str]:
    """The statements that fold ``staging`` into ``target`` by ``keys``.

    ``dialect="merge"`` gives one standard ``MERGE INTO`` (Derby, PostgreSQL 15+,
    SQL Server, Oracle).  ``dialect="mysql"`` deletes the rows of the staged keys
    and inserts them anew; run both in one transaction if readers must not see
    the state between them.  A NULL key is one row like any other.
    """
    cols = [*keys, *values]
    if dialect == "mysql":
        same = " AND ".join(f"t.{k} <=> s.{k}" for k in keys)
        return [f"DELETE t FROM {target} t JOIN {staging} s ON {same}",
                f"INSERT INTO {target} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging}"]
    on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    sets = ", ".join(f"{v} = s.{v}" for v in values)
    return [f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
            f"VALUES ({', '.join('s.' + c for c in cols)})"]


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                run_statement: Callable[[str], None], properties: dict | None = None,
                dialect: str = "merge", batch_size: int = 1000) -> None:
    """Keep one row per key in ``table``: stage ``df`` from the executors, then merge.

    ``df`` must hold at most one row per key with absolute values.
    ``run_statement`` executes one SQL statement against the database (the
    caller owns the connection).  The staging table has a new name each time and
    is dropped after the merge.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    df.write.option("batchsize", str(batch_size)).jdbc(url, staging, properties=properties or {})
    values = [c for c in df.columns if c not in keys]
    try:
        for statement in merge_statements(table, staging, keys, values, dialect):
            run_statement(statement)
    finally:
        run_statement(f"DROP TABLE {staging}")


def jdbc_upsert_handler(url: str, table: str, keys: Sequence[str], run_statement: Callable[[str], None],
                        properties: dict | None = None, dialect: str = "merge") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that upserts each micro-batch's totals by ``keys``.

    A replayed batch merges the same absolute values again: a no-op on the target.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_jdbc(batch, url, table, keys, run_statement, properties=properties, dialect=dialect)
    return handle

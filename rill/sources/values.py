"""Small literal tables and named views.

``values_table`` builds a joinable table from literal rows through SQL
``VALUES``, so mixed integer widths widen to a common type (``INT`` and
``BIGINT`` give ``BIGINT``).  ``register_view`` names the fields of a
DataFrame and registers it for SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) + ("L" if isinstance(v, int) and abs(v) >= 2 ** 31 else "")
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def values_table(spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]) -> DataFrame:
    """A table of literal ``rows`` with columns ``names``; column types widen across rows."""
    body = ", ".join("(" + ", ".join(_literal(v) for v in row) + ")" for row in rows)
    cols = ", ".join(f"`{n}`" for n in names)
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({cols})")


def register_view(df: DataFrame, name: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rename the fields of ``df`` (by position) and register it as temporary view ``name``."""
    named = df.toDF(*names) if names else df
    named.createOrReplaceTempView(name)
    return named

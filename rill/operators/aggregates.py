"""Grouped aggregates with the exact result types the reports need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_average(df: DataFrame, keys: Sequence[Column | str], value: str,
                    out: str) -> DataFrame:
    """Average of an integer column as an ``INT``, truncated toward zero.

    Computed as ``sum DIV count`` (integer division, ``-7 DIV 2 = -3``), so it
    is exact for any sum; a group whose values are all NULL gives NULL.  The
    sum and count are ordinary partial aggregates, combined map-side before
    the shuffle.
    """
    grouped = df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    key_cols = [c for c in grouped.columns if c not in ("_sum", "_n")]
    return grouped.select(
        *key_cols,
        F.expr("CAST(CASE WHEN _n = 0 THEN NULL ELSE _sum DIV _n END AS INT)").alias(out))


def count_non_null(df: DataFrame, keys: Sequence[str], value: str, out: str = "cnt") -> DataFrame:
    """Count of non-NULL ``value`` per key; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(value).alias(out))


def record_multiplicity(df: DataFrame, out: str = "copies") -> DataFrame:
    """One row per distinct whole record with the number of equal rows.

    Grouping by all columns treats NULL as equal to NULL, as record identity
    requires.  Partial counts per task shrink repeated records before the
    shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (batch), or once when first seen (append stream)."""
    return df.dropDuplicates()


def sum_as_bigint(value: str | Column) -> Column:
    """Sum of non-NULL values as ``BIGINT``; NULL when every value is NULL."""
    return F.sum(F.col(value) if isinstance(value, str) else value).cast("bigint")

"""Reading the stored Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``.

    Parquet keeps column pruning and filter pushdown, so callers select only
    the columns they use and Spark reads only those.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

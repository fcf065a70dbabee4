"""File sinks: CSV (plain and partitioned), quarantine folders, registered tables.

CSV options are set so that text survives a round trip unchanged: leading and
trailing spaces are kept, line breaks are written as escape sequences, so that files
can still be read in splits, and NULL is written as an empty field.  CSV cannot
tell an empty string from NULL on the way back: both read as NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


#: Text and the escape sequence that stands for it in a file, the escape character itself first.
ESCAPES = {"\x1b": "\x1b0", "\n": "\x1b1", "\r": "\x1b2"}


def _replace_text(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    columns = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            for old, new in pairs.items():
                value = F.replace(value, F.lit(old), F.lit(new))
        columns.append(value.alias(field.name))
    return df.select(*columns)


def escape_breaks(df: DataFrame) -> DataFrame:
    """``df`` with the line breaks of its texts as escape sequences, as :func:`read_csv` expects them."""
    return _replace_text(df, ESCAPES)


def write_csv(df: DataFrame, path: str, partition_by: str | list[str] | None = None,
              sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless CSV under ``path``."""
    writer = escape_breaks(df).write.mode(mode).options(**CSV_OPTIONS).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Read headerless CSV with a declared schema (never inferred).

    Partition folders such as ``dt=20260302`` become columns typed by the
    declared schema, so a day string keeps its text.
    """
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    stored = spark.read.schema(schema).options(**opts).option("sep", sep).csv(path)
    return _replace_text(stored, {new: old for old, new in reversed(ESCAPES.items())})


def write_csv_partitioned(spark: SparkSession, df: DataFrame, path: str,
                          schema: T.StructType | str, partition_by: str) -> DataFrame:
    """Write ``df`` as CSV partitioned by ``partition_by`` and read it back."""
    write_csv(df, path, partition_by=partition_by)
    back = read_csv(spark, path, schema)
    return back.select(*df.columns)


def write_quarantine(spark: SparkSession, rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected rows to a quarantine folder (Parquet) and read them back."""
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def register_sink_table(spark: SparkSession, name: str, schema: T.StructType | str,
                        path: str, fmt: str = "parquet") -> str:
    """Create a table with a declared row type at ``path`` and return its name.

    The name gets a unique suffix so concurrent runs do not collide.
    """
    if not isinstance(schema, str):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    table = f"{name}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {table} ({schema}) USING {fmt} LOCATION '{path}'")
    return table


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into ``table`` matching columns by position.

    Each value is cast to the table's column type under the ANSI store
    assignment rules, so a value that does not fit fails the job.
    """
    df.write.insertInto(table, overwrite=overwrite)


def conform_to(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Cast and rename the columns of ``df`` by position to a declared row type.

    A non-NULL value that does not fit its target type fails the job,
    whatever the session's ANSI setting.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns for a row type of {len(schema.fields)}")
    out = []
    for src, f in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        cast = c.try_cast(f.dataType)
        out.append(F.when(c.isNotNull() & cast.isNull(),
                          F.raise_error(F.lit(f"value of {src} does not fit {f.dataType.simpleString()}"))
                          .cast(f.dataType))
                   .otherwise(cast).alias(f.name))
    return df.select(*out)

"""User-defined functions for SQL: integer addition and stringification.

Functions are registered for SQL use in two ways: by program (a vectorised
pandas function, run on Arrow batches) and by a SQL statement (a SQL-bodied
function that Spark inlines into generated code).  Prefer the SQL form in hot
paths; the program form is for logic SQL cannot express.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


@F.pandas_udf(T.IntegerType())
def int_add(a: pd.Series, b: pd.Series) -> pd.Series:
    """INT + INT -> INT; NULL in gives NULL out; overflow raises."""
    total = a.astype("Int64") + b.astype("Int64")
    if ((total > INT_MAX) | (total < INT_MIN)).any():
        raise ArithmeticError("integer overflow in int_add")
    return total.astype("Int32")


def register_int_add(spark: SparkSession, name: str = "int_add") -> str:
    """Register :func:`int_add` for SQL by program."""
    spark.udf.register(name, int_add)
    return name


def register_int_add_sql(spark: SparkSession, name: str = "int_add_sql") -> str:
    """Register the same addition by a SQL statement (inlined by Spark).

    The overflow check does not depend on the session's ANSI setting.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(a INT, b INT) RETURNS INT
        RETURN CASE WHEN a IS NULL OR b IS NULL THEN NULL
                    WHEN try_add(a, b) IS NULL THEN raise_error('integer overflow in {name}')
                    ELSE a + b END""")
    return name


def register_stringify(spark: SparkSession, name: str = "stringify") -> str:
    """Register one SQL name that turns an integer, a boolean or any value into text.

    Spark functions have no overloads, so the function takes ``STRING`` and
    callers' values are cast on the way in: integers give decimal text,
    booleans ``true``/``false``, NULL gives NULL.  Names are case-insensitive.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(v STRING) RETURNS STRING RETURN v")
    return name

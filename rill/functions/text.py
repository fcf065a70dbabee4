"""Text fields of delimited message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split on the literal ``sep``, keeping empty fields (NULL text gives NULL)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, r"\Q" + sep + r"\E", -1)


def field(parts: Column, n: int) -> Column:
    """Field ``n`` (1-based) of split text; NULL beyond the end."""
    return F.get(parts, n - 1)

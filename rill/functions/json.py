"""JSON columns: validity, nested paths and documents embedded in strings.

Documents are parsed once per row into Spark's binary ``VARIANT`` form
(``try_parse_json``) and fields are read from it by path; a document that
is not valid JSON gives NULL instead of failing the job.  A path that ends
at a string gives its text (escapes decoded); any other value gives its
compact JSON text, so an empty array reads as ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """Text to ``VARIANT``; NULL when the text is NULL or not valid JSON.

    The parser ignores what follows the first value, so the text is read as the
    first of two array elements: anything after the document breaks that array.
    """
    text = F.col(text) if isinstance(text, str) else text
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    return F.when(F.array_size(both) == 2, F.get(both, F.lit(0)))


def looks_like_object(text: Column | str) -> Column:
    """Cheap test that parsed text is an object: its first non-blank character is ``{``.

    Combine with a successful :func:`parse` of the same text.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def is_object(v: Column) -> Column:
    """True when a parsed value is a JSON object (NULL-safe: false for NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_nonempty_object(v: Column) -> Column:
    """True when a parsed value is a JSON object with at least one field."""
    schema = F.schema_of_variant(v)
    return F.coalesce(schema.startswith("OBJECT") & (schema != F.lit("OBJECT<>")), F.lit(False))


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` as text: a string's text, else its compact JSON."""
    return F.try_variant_get(v, path, "string")


def value_at(v: Column, path: str, dtype: str) -> Column:
    """The value at ``path`` cast to ``dtype``; NULL when missing or not castable."""
    return F.try_variant_get(v, path, dtype)


def sub_document(v: Column, path: str) -> Column:
    """The value at ``path`` as ``VARIANT`` (JSON null and missing give NULL)."""
    return F.try_variant_get(v, path, "variant")


def has_field(v: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON null."""
    return F.coalesce(~F.is_variant_null(sub_document(v, path)) & sub_document(v, path).isNotNull(),
                      F.lit(False))


def embedded_document(v: Column, path: str) -> Column:
    """A nested document that may arrive as an object or as JSON inside a string.

    The value at ``path`` is taken as text (an object gives its JSON text,
    a string its decoded content) and parsed again.
    """
    return parse(text_at(v, path))


def repair_quoted_object(text: Column | str, field: str) -> Column:
    """Undo the wrapping of an object in quotes without escaping its inner quotes.

    ``"field": "{...}"`` becomes ``"field": {...}``.  Only meant for text that
    does not parse as it is.  The object may hold line breaks.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r'"' + field + r'"\s*:\s*"((?s)\{.*\})"', '"' + field + '": $1')

"""Typed access to the free-form ``customers.details`` JSON text.

``details`` should hold exactly one JSON object. To test that and extract its
fields, the text is wrapped as ``[details]`` and parsed as an array of objects:
text with anything after the object (a second object, comments, stray words),
cut-off text, single quotes, bare words, or a top-level value that is not an
object all fail to parse or do not yield one object. A stray ``]`` would close
that wrapper early, so the text must also parse as the value of ``{"v": ...}``. A repeated key keeps
its last value, and numbers come back as they are written (``1.50`` stays ``1.50``), so a ``zip_code``
stored as a number or as a string reads the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DETAIL_FIELDS = ("city", "country", "zip_code", "phone")
_WRAPPED_SCHEMA = "array<struct<" + ", ".join(f"{f}: string" for f in DETAIL_FIELDS) + ">>"
_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Everything up to the next number outside of strings, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def _fields_as_written(details: Column, parsed: Column) -> Column:
    """``parsed`` with fractions as they stand in the text, which the parser writes its own way."""
    quoted = F.from_json(F.regexp_replace(details, _NEXT_NUMBER, '$1"$2"'), _WRAPPED_SCHEMA[6:-1], _PARSE_OPTIONS)
    return F.when(details.rlike(r"[0-9][.eE]"), F.struct(*[
        F.when(parsed[f].rlike(r"^-?[0-9]"), quoted[f]).otherwise(parsed[f]).alias(f) for f in DETAIL_FIELDS])).otherwise(parsed)


def details_object(details: Column | str) -> Column:
    """A struct of the known detail fields, or NULL when the text is null or
    is not exactly one valid JSON object."""
    col = F.col(details) if isinstance(details, str) else details
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit("]")), _WRAPPED_SCHEMA, _PARSE_OPTIONS)
    inner = F.from_json(F.concat(F.lit('{"v":'), col, F.lit("}")), "v struct<city: string>", _PARSE_OPTIONS)
    return F.when((F.size(parsed) == 1) & inner["v"].isNotNull(), _fields_as_written(col, F.get(parsed, 0)))


def details_is_valid(details: Column | str) -> Column:
    """True when details is exactly one JSON object; NULL when details is NULL."""
    col = F.col(details) if isinstance(details, str) else details
    return F.when(col.isNotNull(), details_object(col).isNotNull())


def detail_field(details: Column | str, field: str) -> Column:
    """One field of the details object as text; NULL when absent, JSON null,
    or when the text is not one valid object."""
    return details_object(details).getField(field)

"""Search terms as case-insensitive LIKE patterns.

A term matches when the text contains it as a LIKE pattern: ``%`` is any run,
``_`` any one character and a backslash makes the next character literal. The
term is neither trimmed nor escaped. Spark rejects a backslash before an
ordinary character, which simply means that character, so such backslashes
are dropped before matching.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keeps "\%", "\_" and "\\" (real escapes) and drops a backslash before any
# other character, which would otherwise be rejected by Spark's LIKE.
_NEEDLESS_ESCAPE = re.compile(r"(\\[%_\\])|\\(.)", re.DOTALL)
_NEEDLESS_ESCAPE_JAVA = r"(?s)(\\[%_\\])|\\(.)"
# Unicode-aware white space, as .NET's IsNullOrWhiteSpace sees it.
_BLANK_JAVA = r"(?U)^\s*$"


def is_blank(term: str | None) -> bool:
    """Null, empty or white space only (tabs and newlines included)."""
    return term is None or term.strip() == "" or term.isspace()


def is_blank_after_space_trim(term: str | None) -> bool:
    """Null, or empty once spaces (only) are removed at both ends.

    This is the SQL functions' test: a tab or newline term is searched for."""
    return term is None or term.strip(" ") == ""


def contains_pattern(term: str) -> str:
    """``'%' + term + '%'`` in a form Spark's LIKE accepts."""
    return _NEEDLESS_ESCAPE.sub(lambda m: m.group(1) or m.group(2), f"%{term}%")


def contains_pattern_col(term: Column) -> Column:
    """Column version of :func:`contains_pattern` for per-row terms."""
    return F.regexp_replace(F.concat(F.lit("%"), term, F.lit("%")), _NEEDLESS_ESCAPE_JAVA, "$1$2")


def is_blank_col(term: Column) -> Column:
    """Column version of :func:`is_blank`."""
    return term.isNull() | term.rlike(_BLANK_JAVA)


def matches_any(pattern: str | Column, *columns: Column) -> Column:
    """True when any column matches the LIKE pattern ignoring case."""
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    cond = None
    for c in columns:
        m = F.ilike(c, pat)
        cond = m if cond is None else (cond | m)
    return cond

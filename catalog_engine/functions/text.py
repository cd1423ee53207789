"""Text predicates and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s under (?U)) plus the ASCII separators
# U+001C..U+001F, which Python's str.strip() also removes.
_WS = r"\s\x1c-\x1f"


def non_blank(c: Column) -> Column:
    """True when the text has a character that is not white space.

    NULL and empty text give false.
    """
    return F.coalesce(c.rlike(rf"(?U)[^{_WS}]"), F.lit(False))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"(?U)^[{_WS}]+|[{_WS}]+\z", "")


def collapse_ws(c: Column) -> Column:
    """Replace each run of Unicode white space with one ASCII space."""
    return F.regexp_replace(c, rf"(?U)[{_WS}]+", " ")


def has_outer_ws(c: Column) -> Column:
    return c.rlike(rf"(?U)^[{_WS}]|[{_WS}]\z")


def search_term(c: Column) -> Column:
    """Trimmed, lower-cased search text; NULL when nothing is left."""
    t = F.lower(strip_ws(c))
    return F.when(t != "", t)

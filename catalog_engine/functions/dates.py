"""Release-date parsing.

Three parsers are needed:

* ``parse_steam_date`` -- store A writes 'Mar 5, 2022'.
* ``parse_iso_date``   -- store B writes 'yyyy-MM-dd'.
* ``parse_release_text`` -- the validator's six formats, tried in order; the
  first format that yields a real date decides.

Dates are built from regular-expression groups so that the whole text must
match, years have exactly four digits and impossible days (31/02) give NULL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalog_engine.functions.text import collapse_ws, has_outer_ws
from catalog_engine.settings import date_lit

# Shapes of the accepted formats: the whole text, one- or two-digit day and
# month, a four-digit year other than 0000.  Spark's own parser then decides
# whether the day exists.
_Y = r"(?!0000)[0-9]{4}"
_DM = r"[0-9]{1,2}"
_MON_D_Y = rf"^[A-Za-z]{{3}} {_DM}, {_Y}\z"
_Y_M_D_DASH = rf"^{_Y}-{_DM}-{_DM}\z"
_D_M_Y_SLASH = rf"^{_DM}/{_DM}/{_Y}\z"
_D_M_Y_DASH = rf"^{_DM}-{_DM}-{_Y}\z"
_Y_M_D_SLASH = rf"^{_Y}/{_DM}/{_DM}\z"
_ISO = rf"^{_Y}-[0-9]{{2}}-[0-9]{{2}}\z"

# The validator's formats in the order they are tried.
RELEASE_FORMATS = [
    (_MON_D_Y, "MMM d, yyyy"),
    (_Y_M_D_DASH, "yyyy-M-d"),
    (_D_M_Y_SLASH, "d/M/yyyy"),
    (_D_M_Y_SLASH, "M/d/yyyy"),
    (_D_M_Y_DASH, "d-M-yyyy"),
    (_Y_M_D_SLASH, "yyyy/M/d"),
]


def _parse(c: Column, shape: str, pattern: str) -> Column:
    """The date when ``c`` has the shape and the day exists, else NULL."""
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def parse_steam_date(c: Column) -> Column:
    """'Mar 5, 2022': English month abbreviation in any case, one space, a
    one- or two-digit day, a comma, one space, a four-digit year."""
    return _parse(c, _MON_D_Y, "MMM d, yyyy")


def parse_iso_date(c: Column) -> Column:
    """Exactly yyyy-MM-dd forming a real date."""
    return _parse(c, _ISO, "yyyy-MM-dd")


def parse_release_text(c: Column) -> Column:
    """The six validator formats in order: 'Mon d, yyyy', yyyy-M-d, d/M/yyyy,
    M/d/yyyy, d-M-yyyy, yyyy/M/d.  Inner white-space runs count as one
    space; outer white space makes the text unparseable.  The first format
    that yields a real date decides."""
    t = collapse_ws(c)
    parsed = F.coalesce(*[_parse(t, shape, pattern) for shape, pattern in RELEASE_FORMATS])
    return F.when(~has_outer_ws(c), parsed)


def release_text_valid(c: Column, as_of: date) -> Column:
    """The validator's verdict: parses and is not after ``as_of``."""
    return F.coalesce(parse_release_text(c) <= date_lit(as_of), F.lit(False))

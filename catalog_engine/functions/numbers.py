"""Money and number parsing.  No locale is guessed: '1,299.00' and '14,99€'
are not numbers, and neither is 'NaN'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def parse_price_text(c: Column) -> Column:
    """Store-A formatted price: drop every '$'; empty gives 0, a plain
    (optionally negative) decimal gives its value, anything else NULL."""
    t = F.replace(c, F.lit("$"), F.lit(""))
    return F.when(t == "", F.lit(0.0)).when(t.rlike(_SIGNED_DECIMAL), t.cast("double"))


def money_amount(c: Column) -> Column:
    """Store-B money amount text: a plain unsigned decimal, else NULL."""
    return F.when(c.rlike(_DECIMAL), c.cast("double"))


def discount_value(c: Column) -> Column:
    """Store-B discount text: missing or empty gives 0, a plain decimal its
    value, other text NULL."""
    return F.when(c.isNull() | (c == ""), F.lit(0.0)).when(c.rlike(_DECIMAL), c.cast("double"))


def is_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))

"""JSON access through Spark's VARIANT type.

A landed document is parsed once with ``try_parse_json``; malformed or
truncated text gives NULL.  VARIANT keeps the JSON type of every value, which
the validation rules need: an id must be a JSON integer (not ``"12"``, not
``12.0``), a flag must be a JSON boolean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(c: Column) -> Column:
    """VARIANT of a JSON text; NULL when the text is not valid JSON."""
    return F.try_parse_json(c)


def get(v: Column, path: str) -> Column:
    """Sub-value as VARIANT; SQL NULL when absent, VARIANT null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def get_as(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def member(obj: Column, key: Column) -> Column:
    """Member of a JSON object whose name is the (per-row) value of ``key``."""
    return F.try_element_at(F.try_variant_get(obj, "$", "map<string,variant>"), key)


def is_object(v: Column) -> Column:
    """The value is a JSON object.  A cast to a one-field struct succeeds
    only for objects and costs one field lookup, where the schema of the
    value would walk the whole document."""
    return F.try_variant_get(v, "$", "struct<__probe: variant>").isNotNull()


def is_true(v: Column) -> Column:
    """The value is the JSON literal ``true``."""
    return F.coalesce(
        (F.schema_of_variant(v) == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"),
        F.lit(False),
    )


# JSON type of each VARIANT base type name.
_KINDS = {
    "VOID": "null", "BOOLEAN": "boolean", "STRING": "string",
    "BIGINT": "integer", "INT": "integer", "SMALLINT": "integer", "TINYINT": "integer",
    "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
    "OBJECT": "object", "ARRAY": "array",
}


def kind(v: Column, raw: Column | None = None) -> Column:
    """JSON type name: integer, number, string, boolean, null, object, array,
    or 'absent' for a missing member.

    VARIANT stores ``1.0`` as DECIMAL(1,0), like an integer too large for
    BIGINT; ``raw`` (the value's JSON text) separates the two when given.
    The schema of the value is rendered once and mapped by its base name.
    """
    t = F.schema_of_variant(v)
    kinds = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    by_name = F.coalesce(F.element_at(kinds, F.regexp_extract(t, r"^[A-Z]+", 0)), F.lit("other"))
    if raw is not None:
        by_name = F.when(t.rlike(r"^DECIMAL\([0-9]+,0\)$") & raw.rlike(r"^-?[0-9]+\z"), F.lit("integer")) \
            .otherwise(by_name)
    return F.when(v.isNull(), F.lit("absent")).otherwise(by_name)


def as_text(v: Column) -> Column:
    """The value as text (numbers in decimal, strings unquoted)."""
    return F.try_variant_get(v, "$", "string")


def integer_or_digits(v: Column, raw: Column | None = None) -> Column:
    """BIGINT from a JSON integer or a digit-only string, else NULL."""
    k = kind(v, raw)
    txt = as_text(v)
    return (
        F.when(k == "integer", txt.try_cast("bigint"))
        .when((k == "string") & txt.rlike(r"^[0-9]+\z"), txt.try_cast("bigint"))
    )


def with_parsed(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Adds ``out``, the VARIANT of ``text_col``, parsed exactly once per row.

    Filters on values derived from a parsed column would otherwise be pushed
    below the projection with the parse inlined, parsing every document
    twice.  Producing the column through a one-element generator keeps later
    filters above it.
    """
    return materialize(df, F.try_parse_json(F.col(text_col)), out)


def materialize(df: DataFrame, expr: Column, out: str) -> DataFrame:
    """Adds ``out`` = ``expr`` computed once per row (see ``with_parsed``)."""
    return df.select("*", F.explode(F.array(expr)).alias(out))

"""Column expressions: dates, prices, white space and JSON types."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from catalog_engine.functions import json as J
from catalog_engine.functions.dates import parse_iso_date, parse_release_text, parse_steam_date
from catalog_engine.functions.numbers import discount_value, money_amount, parse_price_text
from catalog_engine.functions.text import non_blank, search_term

RELEASE_CASES = [
    ("Mar 25, 2022", date(2022, 3, 25)), ("mar 25, 2022", date(2022, 3, 25)),
    ("2022-03-25", date(2022, 3, 25)), ("25/03/2022", date(2022, 3, 25)),
    ("03/25/2022", date(2022, 3, 25)), ("25-03-2022", date(2022, 3, 25)),
    ("2022/03/25", date(2022, 3, 25)), ("Jan 1, 2020", date(2020, 1, 1)),
    ("2022-3-5", date(2022, 3, 5)), ("03/04/2022", date(2022, 4, 3)),
    ("01/12/2025", date(2025, 12, 1)), ("07/22/2019", date(2019, 7, 22)),
    ("Mar  25, 2022", date(2022, 3, 25)), ("Mar\t25, 2022", date(2022, 3, 25)),
    ("25/03/22", None), ("25-03-22", None), (" 2022-03-25", None), ("2022-03-25 ", None),
    ("March 25, 2022", None), ("25 Mar, 2022", None), ("31/02/2022", None), ("2022.03.25", None),
    ("2022-03-25T00:00:00", None), ("Coming soon", None), ("N/A", None), ("", None),
    ("0000-01-01", None), ("Q2 2021", None), ("2024-02-29", date(2024, 2, 29)), ("2023-02-29", None),
]


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_release_text_formats(spark):
    got = _one(spark, parse_release_text, [v for v, _ in RELEASE_CASES])
    assert got == [d for _, d in RELEASE_CASES]


def test_steam_date_is_strict(spark):
    values = ["Mar 5, 2022", "MAR 05, 2022", "Mar  5, 2022", "5 Mar, 2022", "Coming soon", "", "Q2 2021",
              "Jan 1, 2099", "Feb 30, 2020"]
    assert _one(spark, parse_steam_date, values) == [
        date(2022, 3, 5), date(2022, 3, 5), None, None, None, None, None, date(2099, 1, 1), None]


def test_iso_date(spark):
    values = ["2020-01-15", "07/22/2019", "2020-01-15T10:00:00+00:00", "2020-1-5", "2021-02-29"]
    assert _one(spark, parse_iso_date, values) == [date(2020, 1, 15), None, None, None, None]


def test_price_text(spark):
    values = ["$19.99", "", "$0.00", "$1,299.00", "19,99€", "NaN", "$", "-1.50", "12", "1.", ".5", "$$5"]
    assert _one(spark, parse_price_text, values) == [
        19.99, 0.0, 0.0, None, None, None, 0.0, -1.5, 12.0, None, None, 5.0]


def test_money_and_discount(spark):
    values = ["9.99", "0.00", "", "NaN", "9,99", "-1", None]
    assert _one(spark, money_amount, values) == [9.99, 0.0, None, None, None, None, None]
    assert _one(spark, discount_value, values) == [9.99, 0.0, 0.0, None, None, None, 0.0]


@pytest.mark.parametrize("text,expected", [
    ("a", True), ("", False), ("   ", False), ("\t", False), (" ", False), ("　", False),
    ("\x1c\x1d\x1e\x1f", False), (" x", True), ("​", True), ("N/A", True), (None, False),
])
def test_non_blank(spark, text, expected):
    assert _one(spark, non_blank, [text]) == [expected]


def test_search_term(spark):
    assert _one(spark, search_term, ["  FERAL ", "　Ōmura\t", "", "   ", None, "Nana's"]) == [
        "feral", "ōmura", None, None, None, "nana's"]


def test_json_kinds(spark):
    docs = ['{"a": 1}', '{"a": -7}', '{"a": 1.0}', '{"a": 1e2}', '{"a": "1"}', '{"a": true}',
            '{"a": null}', '{"b": 1}', '{"a": [1]}', '{"a": {"x": 1}}', '{"a": 12345678901234567890123}']
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    v = J.get(J.parse(F.col("j")), "$.a")
    got = [r[0] for r in df.select(J.kind(v, F.get_json_object("j", "$.a"))).collect()]
    assert got == ["integer", "integer", "number", "number", "string", "boolean", "null", "absent",
                   "array", "object", "integer"]


def test_member_by_runtime_key(spark):
    df = spark.createDataFrame([("7", '{"7": {"x": 1}}'), ("7", '{"8": {"x": 1}}'), ("7", "[1]"),
                                ("7", "{bad")], "k string, j string")
    got = [r[0] for r in df.select(J.member(J.parse(F.col("j")), F.col("k")).isNotNull()).collect()]
    assert got == [True, False, False, False]

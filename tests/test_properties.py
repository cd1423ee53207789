"""Property tests: Spark expressions against plain-Python models of the rules."""

import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_engine.functions.dates import parse_release_text
from catalog_engine.functions.numbers import parse_price_text
from catalog_engine.functions.text import non_blank

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FORMATS = [  # (pattern, order of year, month, day groups); the month may be a name
    (r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", (3, 1, 2)),
    (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", (1, 2, 3)),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", (3, 2, 1)),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", (3, 1, 2)),
    (r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", (3, 2, 1)),
    (r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", (1, 2, 3)),
]
# White space as Python's str.isspace() sees it (ASCII separators included).
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


def model_release(text):
    if text is None or text == "" or text[0].isspace() or text[-1].isspace():
        return None
    t = re.sub(r"\s+", " ", text)
    for pattern, (yi, mi, di) in FORMATS:
        m = re.fullmatch(pattern, t)
        if not m:
            continue
        month = m.group(mi)
        month = MONTHS.index(month.lower()) + 1 if month.isalpha() and month.lower() in MONTHS else month
        try:
            return date(int(m.group(yi)), int(month), int(m.group(di)))
        except ValueError:
            continue
    return None


def model_price(text):
    t = text.replace("$", "")
    if t == "":
        return 0.0
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def model_non_blank(text):
    return any(not c.isspace() for c in text)


numbers = st.integers(min_value=0, max_value=40).map(str) | st.sampled_from(["00", "07", "2022", "0000", "99"])
years = st.sampled_from(["2022", "1999", "0000", "0001", "22", "20222", "2024"])
months = st.sampled_from(MONTHS + ["Mar", "MAR", "Sept", "March", "xyz"])
gaps = st.sampled_from([" ", "  ", "\t", "　", "  "])
date_texts = st.one_of(
    st.tuples(months, gaps, numbers, st.sampled_from([",", ", ", ",  "]), years).map(
        lambda p: f"{p[0]}{p[1]}{p[2]}{p[3]}{p[4]}" if p[3] != ", " else f"{p[0]}{p[1]}{p[2]}, {p[4]}"),
    st.tuples(years, st.sampled_from(["-", "/"]), numbers, numbers).map(lambda p: f"{p[0]}{p[1]}{p[2]}{p[1]}{p[3]}"),
    st.tuples(numbers, st.sampled_from(["-", "/"]), numbers, years).map(lambda p: f"{p[0]}{p[1]}{p[2]}{p[1]}{p[3]}"),
    st.text(alphabet="0123456789-/ ,aMr", max_size=12),
).flatmap(lambda t: st.sampled_from([t, " " + t, t + "\t", t]))

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _apply(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@SLOW
@given(st.lists(date_texts, min_size=40, max_size=80))
def test_release_text_matches_model(spark, values):
    assert _apply(spark, parse_release_text, values) == [model_release(v) for v in values]


@SLOW
@given(st.lists(st.text(alphabet="$0123456789.,-€ NaN", max_size=9), min_size=40, max_size=80))
def test_price_text_matches_model(spark, values):
    assert _apply(spark, parse_price_text, values) == [model_price(v) for v in values]


@SLOW
@given(st.lists(st.text(alphabet=SPACES + "ax​", max_size=6), min_size=40, max_size=80))
def test_non_blank_matches_model(spark, values):
    assert _apply(spark, non_blank, values) == [model_non_blank(v) for v in values]


def model_kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(min_value=-10**30, max_value=10**30)
    | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=4,
)


@SLOW
@given(st.lists(json_values, min_size=30, max_size=60))
def test_json_kind_matches_python_types(spark, values):
    import json

    from catalog_engine.functions import json as J

    docs = [json.dumps({"v": v}) for v in values] + ['{"w": 1}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, j string")
    v = J.get(J.parse(F.col("j")), "$.v")
    got = [r[1] for r in df.select("i", J.kind(v, F.get_json_object("j", "$.v"))).orderBy("i").collect()]
    assert got == [model_kind(x) for x in values] + ["absent"]

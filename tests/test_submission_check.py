"""Submissions checked against the stores' records, and the shape of the feeds; all rows are made up."""

import json
from datetime import date, datetime

from catalog_engine.operators import shape
from tests.helpers import T0, pages, responses


def test_paths_and_types_of_all_members(spark):
    text = '{"a": [1, 1.0, 1e3, -7, {"b": null}, [true]], "": {"c d": ""}, "n": 123456789012345678901234567890, "e": []}'
    assert shape.typed_paths(shape.parse(text)) == {
        ("a", "array"), ("a[]", "integer"), ("a[]", "number"), ("a[]", "object"), ("a[].b", "null"), ("a[]", "array"),
        ("a[][]", "boolean"), ("", "object"), (".c d", "string"), ("n", "integer"), ("e", "array")}
    page = '{"products": [{"id": 1}, 3, {"id": "1"}, {"id": 2}]}'
    bodies = spark.createDataFrame(
        [("gog", None, page, datetime(2026, 3, 2, 23)), ("gog", None, '{"products": [{"id": 5}]}', datetime(2026, 3, 4)),
         ("gog", None, '{"products": 1}', T0), ("steam", "4", '{"4": {"data": {"x": "\\ud800"}}}', T0)],
        "store string, app_id string, body string, fetched_at timestamp_ntz")
    assert {tuple(r) for r in shape.members(bodies).collect()} == {
        ("gog", "id", "integer", 3, date(2026, 3, 2), date(2026, 3, 4)),
        ("gog", "id", "string", 1, date(2026, 3, 2), date(2026, 3, 2)),
        ("steam", "x", "string", 1, T0.date(), T0.date())}

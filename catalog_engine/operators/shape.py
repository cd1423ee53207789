"""The shape of the landed feeds: which members occur, with which JSON types.

Python parses the text itself here, since only the text tells ``1`` from
``1.0``.  Each task counts its own documents per path, type and day, so only
such counts are shuffled, never documents.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Number(str):
    """A number as it was written."""


def _type(value: object) -> str:
    if isinstance(value, _Number):
        return "integer" if value.lstrip("-").isdigit() else "number"
    return {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "null")


def parse(text: str) -> object:
    """A JSON text, its numbers kept as written."""
    return json.loads(text, parse_int=_Number, parse_float=_Number)


def typed_paths(document: dict) -> set[tuple[str, str]]:
    """The path and JSON type of every value inside a document, at any depth.

    Member names are joined by dots; an element of an array adds ``[]``.
    """
    found, todo = set(), [("", document)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path or value is not document else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, _type(v)) for p, v in inner)
        todo += inner
    return found


def _documents(app_id: str | None, body: object) -> list[dict]:
    """The details object of a store-A response, or the products of a store-B page."""
    if app_id is not None:
        return [body[app_id]["data"]]
    products = body.get("products")
    return [p for p in products if isinstance(p, dict)] if isinstance(products, list) else []


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        n = Counter()
        for store, app_id, body, day in frame.itertuples(index=False):
            for document in _documents(app_id, parse(body)):
                n.update((store, path, kind, day) for path, kind in typed_paths(document))
        rows = [(store, path.encode("utf-8", "replace").decode(), kind, day, k) for (store, path, kind, day), k in n.items()]
        yield pd.DataFrame(rows, columns=["store", "path", "json_type", "day", "n"])


def members(bodies: DataFrame) -> DataFrame:
    """One row per store, path and JSON type with the number of documents that
    hold it and the first and last day.

    ``bodies`` holds valid JSON texts: store, app_id (null for catalog pages),
    body and fetched_at.
    """
    texts = bodies.select("store", "app_id", "body", F.to_date("fetched_at").alias("day"))
    counts = texts.mapInPandas(_counts, "store string, path string, json_type string, day date, n long")
    return counts.groupBy("store", "path", "json_type").agg(
        F.sum("n").alias("n_documents"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))

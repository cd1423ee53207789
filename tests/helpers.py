"""Builders of small landed tables for tests."""

from __future__ import annotations

import json
from datetime import datetime

from catalog_engine.sources import schemas

T0 = datetime(2026, 3, 1, 12, 0, 0)


def steam_body(app_id: str, data: dict | None = None, success=True, key: str | None = None) -> str:
    entry = {"success": success}
    if data is not None:
        entry["data"] = data
    return json.dumps({key or app_id: entry})


def steam_data(appid, name="Game", price="$9.99", date="Mar 5, 2022", dev=("Dev",), pub=("Pub",),
               genres=(("1", "Action"),), platforms=None, is_free=False, **extra) -> dict:
    d = {"steam_appid": appid, "name": name, "is_free": is_free}
    if price is not None:
        d["price_overview"] = {"final_formatted": price}
    if date is not None:
        d["release_date"] = {"date": date}
    if dev is not None:
        d["developers"] = list(dev)
    if pub is not None:
        d["publishers"] = list(pub)
    if genres is not None:
        d["genres"] = [{"id": i, "description": n} for i, n in genres]
    d["platforms"] = platforms if platforms is not None else {"windows": True, "mac": False, "linux": True}
    d.update(extra)
    return d


def responses(spark, rows):
    """rows: (app_id, status, body, fetched_at, file_name)."""
    out = [(a, s, b, f, f, n) for a, s, b, f, n in rows]
    return spark.createDataFrame(out, schemas.STEAM_RESPONSES)


def product(pid, title="Game", release="2020-01-15", final="9.99", state="active", dev=("Dev",),
            pub=("Pub",), oses=("windows",), tags=("Strategy",), link=None, **price_extra) -> dict:
    price = {"finalMoney": {"amount": final}, "baseMoney": {"amount": final}, "currency": "USD"}
    price.update(price_extra)
    return {"id": pid, "title": title, "releaseDate": release, "storeReleaseDate": None, "price": price,
            "productState": state, "storeLink": link or f"https://shop-b.example.invalid/{pid}",
            "developers": list(dev), "publishers": list(pub), "operatingSystems": list(oses),
            "tags": list(tags), "productType": "game"}


def pages(spark, rows):
    """rows: (page, status, body_or_products, fetched_at)."""
    out = []
    for page, status, body, fetched in rows:
        if isinstance(body, list):
            body = json.dumps({"productCount": len(body), "products": body})
        out.append((page, status, body, fetched, f"landing/gog/page_{page}.json"))
    return spark.createDataFrame(out, schemas.GOG_PAGES)

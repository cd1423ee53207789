"""Store B: landed catalog pages to cleaned products.

A page body is ``{"productCount": n, "products": [...]}`` with up to 48
products.  The chain is read -> explode -> flatten -> filter -> dedup ->
project -> conform.  Dedup is across all pages and fetches (a product can
sit on two adjacent pages, and pages can be fetched twice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.functions import json as J
from catalog_engine.functions.dates import parse_iso_date
from catalog_engine.functions.numbers import discount_value, money_amount
from catalog_engine.settings import GOG_PAGE_SIZE

STORE = "gog"
N_OS_SLOTS = 3
N_TAG_SLOTS = 10

OS_COLUMNS = [f"os{i}" for i in range(1, N_OS_SLOTS + 1)]
TAG_COLUMNS = [f"tag{i}" for i in range(1, N_TAG_SLOTS + 1)]

FLATTEN_COLUMNS = [
    "page", "item_pos", "id", "title", "release_date", "store_release_date", "final_price",
    "original_price", "discount_pct", "discount_amount", "currency", "state", "link",
    "developer", "publisher", *OS_COLUMNS, *TAG_COLUMNS,
]

# Published names of the 26 projected columns, from the flattened ones.
PROJECT_NAMES = [
    ("id", "id"), ("title", "title"), ("release_text", "releaseDate"),
    ("store_release_text", "storeReleaseDate"), ("final_price", "FinalPrice"),
    ("original_price", "OriginalPrice"), ("discount_pct", "PriceDiscountPercentage"),
    ("discount_amount", "PriceDiscountAmount"), ("currency", "PriceCurrency"),
    ("state", "productState"), ("link", "storeLink"), ("developer", "Developer"),
    ("publisher", "Publisher"),
    *[(f"os{i}", f"OperatingSystem{i}") for i in range(1, N_OS_SLOTS + 1)],
    *[(f"tag{i}", f"Tag{i}") for i in range(1, N_TAG_SLOTS + 1)],
]


def successful_pages(pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body is a JSON object, with ``doc`` (VARIANT)
    and ``n_products`` (length of the products array, 0 when missing)."""
    ok = J.with_parsed(pages.where(F.col("status") == 200), "body", "doc").drop("body")
    products = J.get_as(F.col("doc"), "$.products", "array<variant>")
    return ok.where(J.is_object(F.col("doc"))).withColumn(
        "n_products", F.coalesce(F.size(products), F.lit(0)).cast("int"))


def explode_products(read: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``products`` with its 0-based ``item_pos``;
    ``product`` is the element as VARIANT.  With ``keep_empty``, a page
    without products gives one row of nulls."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    products = J.get_as(F.col("doc"), "$.products", "array<variant>")
    return (
        read.select("*", explode(products).alias("item_pos", "product")).drop("status", "doc", "n_products")
        .withColumn("item_pos", F.col("item_pos").cast("int"))
        .withColumn("id", J.as_text(J.get(F.col("product"), "$.id")))
        .withColumn("title", J.as_text(J.get(F.col("product"), "$.title")))
    )


def _tag_slot_ok(t: Column) -> Column:
    """A tag slot passes when it is null, a string, false or the number 0."""
    k = J.kind(t)
    zero = k.isin("integer", "number") & (F.try_variant_get(t, "$", "double") == 0)
    falsy = (k == "boolean") & ~F.try_variant_get(t, "$", "boolean")
    return F.coalesce(k.isin("absent", "null", "string") | zero | falsy, F.lit(False))


def _slots(arr: Column, n: int) -> list[Column]:
    return [F.get(arr, i) for i in range(n)]


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def flatten(products: DataFrame) -> DataFrame:
    """The wide typed row of each product.

    Keeps the raw date texts (``release_text``, ``store_release_text``), the
    raw final amount text and the JSON kinds of the id and of the first ten
    tags, which the validator needs.
    """
    p = F.col("product")
    oses = J.get_as(p, "$.operatingSystems", "array<string>")
    tags = J.get_as(p, "$.tags", "array<string>")
    cols = {
        "release_text": J.get_as(p, "$.releaseDate", "string"),
        "store_release_text": J.get_as(p, "$.storeReleaseDate", "string"),
        "final_text": J.get_as(p, "$.price.finalMoney.amount", "string"),
        "base_text": J.get_as(p, "$.price.baseMoney.amount", "string"),
        "discount_pct": discount_value(J.get_as(p, "$.price.discount", "string")),
        "discount_amount": discount_value(J.get_as(p, "$.price.discountAmount", "string")),
        "currency": J.get_as(p, "$.price.currency", "string"),
        "state": J.get_as(p, "$.productState", "string"),
        "link": J.get_as(p, "$.storeLink", "string"),
        "developers": J.get_as(p, "$.developers", "array<string>"),
        "publishers": J.get_as(p, "$.publishers", "array<string>"),
        "id_kind": J.kind(J.get(p, "$.id")),
        "tag_kinds": F.transform(
            F.coalesce(J.get_as(p, "$.tags", "array<variant>"), F.array().cast("array<variant>")),
            _tag_slot_ok),
    }
    slots = dict(zip(OS_COLUMNS, _slots(oses, N_OS_SLOTS)))
    slots.update(zip(TAG_COLUMNS, _slots(tags, N_TAG_SLOTS)))
    derived = {
        "release_date": parse_iso_date(cols["release_text"]),
        "store_release_date": parse_iso_date(cols["store_release_text"]),
        "final_price": money_amount(cols["final_text"]),
        "original_price": money_amount(cols["base_text"]),
        "developer": _first(cols["developers"]),
        "publisher": _first(cols["publishers"]),
        **slots,
    }
    # One struct behind a generator: filters on these fields stay above it.
    every = {**cols, **derived}
    fields = J.materialize(products, F.struct(*[c.alias(n) for n, c in every.items()]), "_f")
    return fields.select("*", "_f.*").drop("_f", "product")


def is_active_paid() -> Column:
    """Whether a product is priced above zero in the exact state 'active'."""
    return (F.col("final_price") > 0) & (F.col("state") == "active")


def active_paid(flat: DataFrame) -> DataFrame:
    return flat.where(is_active_paid())


def unread_pages(pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body is missing or no JSON object."""
    parsed = J.with_parsed(pages.where(F.col("status") == 200), "body", "doc")
    return parsed.where(~F.coalesce(J.is_object(F.col("doc")), F.lit(False))).drop("doc", "body")


def dedup(flat: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One product per id (and value of the ``per`` columns) across all pages:
    lowest price, then latest fetch, then lowest page, then lowest position."""
    w = Window.partitionBy("id", *per).orderBy(
        F.col("final_price").asc(), F.col("fetched_at").desc(), F.col("page").asc(),
        F.col("item_pos").asc())
    return (
        active_paid(flat).where(F.col("id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def project(products: DataFrame) -> DataFrame:
    """The 26 published columns, raw date texts included."""
    return products.select(*[F.col(src).alias(dst) for src, dst in PROJECT_NAMES])


def conform(products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated products in the shared staging columns (plus the landed
    ``file_name`` and the ``keep`` columns); system and tag slots fold back into
    arrays."""
    return products.select(
        F.col("id").alias("game_id"),
        F.col("title").alias("game_title"),
        parse_iso_date(F.col("release_text")).alias("game_release_date"),
        parse_iso_date(F.col("store_release_text")).alias("store_release_date"),
        "final_price",
        "original_price",
        F.col("discount_pct").alias("price_discount_percentage"),
        F.col("discount_amount").alias("price_discount_amount"),
        F.col("currency").alias("price_currency"),
        F.col("state").alias("product_state"),
        F.col("link").alias("store_link"),
        "developer",
        "publisher",
        F.array_compact(F.array(*OS_COLUMNS)).alias("operating_systems"),
        F.array_compact(F.array(*TAG_COLUMNS)).alias("tags"),
        "file_name",
        *keep,
    )


def product_count(read: DataFrame) -> DataFrame:
    """The store's reported product count: from the latest status-200 page
    with an integer ``productCount`` (ties: the largest); one row, 0 when
    there is none."""
    n = J.get(F.col("doc"), "$.productCount")
    counted = read.select(
        "fetched_at", F.when(J.kind(n) == "integer", J.get_as(n, "$", "bigint")).alias("n")
    ).where(F.col("n").isNotNull())
    return counted.agg(
        F.coalesce(F.max_by("n", F.struct("fetched_at", "n")), F.lit(0).cast("bigint")).alias("n"))


def page_plan(read: DataFrame, page_size: int = GOG_PAGE_SIZE) -> DataFrame:
    """Page numbers 1 .. n // page_size + 1 to fetch; none when n = 0."""
    return (
        product_count(read)
        .where(F.col("n") > 0)
        .select(F.explode(F.sequence(F.lit(1).cast("bigint"),
                                     (F.col("n") / F.lit(page_size)).cast("bigint") + 1)).alias("page"))
    )


def union_pages(flat: DataFrame) -> DataFrame:
    """Surviving products of every page, repeats across pages and fetches
    kept; a page without survivors adds nothing."""
    return active_paid(flat).select("page", "id", "title", "final_price")

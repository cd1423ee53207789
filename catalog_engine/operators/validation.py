"""Record validation as table operators.

Each validator adds ``failed_field`` (the first rule that fails, in rule
order) and ``is_valid``; nothing is dropped here.  Rows are checked with
column expressions, so validation is a narrow transformation with no
shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_engine.functions.dates import parse_release_text, release_text_valid
from catalog_engine.functions.numbers import is_digits
from catalog_engine.functions.text import non_blank
from catalog_engine.operators import gog as gog_ops


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check is not true (NULL counts as a
    failure), or NULL when every rule passes."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules])


def steam_rules(as_of: date) -> list[tuple[str, Column]]:
    """The eleven store-A rules, in order, over ``steam.flatten`` rows."""
    price = F.col("price")
    return [
        ("steam_game_id", F.col("steam_game_id").isNotNull()),
        ("steam_game_name", non_blank(F.col("steam_game_name"))),
        ("price", price.isNotNull() & ~F.isnan(price) & (price >= 0)),
        ("release_date", release_text_valid(F.col("release_text"), as_of)),
        ("developer", non_blank(F.col("developer"))),
        ("publisher", non_blank(F.col("publisher"))),
        ("genre1_id", is_digits(F.col("genre1_id"))),
        ("genre1_name", non_blank(F.col("genre1_name"))),
        ("on_windows_pc_platform", F.col("windows_flag_ok")),
        ("on_apple_mac_platform", F.col("mac_flag_ok")),
        ("on_linux_platform", F.col("linux_flag_ok")),
    ]


def gog_rules(as_of: date) -> list[tuple[str, Column]]:
    """The seven required store-B fields, then the first ten tag slots."""
    price = F.col("final_price")
    rules = [
        ("id", (F.col("id_kind") == "integer") | ((F.col("id_kind") == "string") & is_digits(F.col("id")))),
        ("title", non_blank(F.col("title"))),
        ("FinalPrice", price.isNotNull() & ~F.isnan(price) & (price >= 0)),
        ("releaseDate", release_text_valid(F.col("release_text"), as_of)),
        ("Developer", non_blank(F.col("developer"))),
        ("Publisher", non_blank(F.col("publisher"))),
        ("OperatingSystem1", non_blank(F.col("os1"))),
    ]
    for i in range(gog_ops.N_TAG_SLOTS):
        slot_ok = F.coalesce(F.get(F.col("tag_kinds"), i), F.lit(True))
        rules.append((f"Tag{i + 1}", slot_ok))
    return rules


def with_verdict(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("failed_field", first_failure(rules)).withColumn(
        "is_valid", F.col("failed_field").isNull())


def validate_steam(flat: DataFrame, as_of: date) -> DataFrame:
    return with_verdict(flat, steam_rules(as_of))


def validate_gog(flat: DataFrame, as_of: date) -> DataFrame:
    return with_verdict(flat, gog_rules(as_of))


def date_verdicts(texts: DataFrame, as_of: date, col: str = "date_text") -> DataFrame:
    """``parsed_date`` and ``is_valid`` for a column of date texts."""
    parsed = parse_release_text(F.col(col))
    return texts.select(col, parsed.alias("parsed_date"),
                        F.coalesce(parsed <= F.lit(as_of.isoformat()).cast("date"), F.lit(False)).alias("is_valid"))


def batch_ids(steam_games: DataFrame, gog_games: DataFrame) -> DataFrame:
    """Both stores' cleaned ids in one shared id space, tagged by store."""
    return steam_games.select(F.lit("steam").alias("store"), F.col("steam_game_id").cast("string").alias("id")) \
        .unionByName(gog_games.select(F.lit("gog").alias("store"), F.col("id")))


def duplicate_ids(ids: DataFrame, seen: DataFrame) -> DataFrame:
    """Ids that occur more than once in the batch or were loaded before.

    ``seen`` has one column ``id``.  The batch side is aggregated before the
    join, so each side holds one row per id.
    """
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    seen_ids = seen.select("id").distinct().withColumn("seen_before", F.lit(True))
    return (
        counts.join(seen_ids, "id", "full")
        .select("id", F.coalesce("n", F.lit(0)).alias("n"),
                F.coalesce("seen_before", F.lit(False)).alias("seen_before"))
        .where((F.col("n") > 1) | F.col("seen_before"))
    )


def batch_verdict(steam_checked: DataFrame, gog_checked: DataFrame) -> DataFrame:
    """One row: every cleaned row of each store is valid and no id repeats.

    Both stores' rows are reduced per id first and to one row then, so each
    store's documents are read once; empty input counts as valid.
    """
    steam = steam_checked.select(F.col("steam_game_id").cast("string").alias("id"), F.col("is_valid").alias("steam"),
                                 F.lit(None).cast("boolean").alias("gog"))
    gog = gog_checked.select("id", F.lit(None).cast("boolean").alias("steam"), F.col("is_valid").alias("gog"))
    per_id = steam.unionByName(gog).groupBy("id").agg(
        F.bool_and("steam").alias("steam"), F.bool_and("gog").alias("gog"), F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.bool_and("steam"), F.lit(True)).alias("steam_valid"),
        F.coalesce(F.bool_and("gog"), F.lit(True)).alias("gog_valid"),
        F.coalesce(F.bool_and(F.col("n") == 1), F.lit(True)).alias("no_duplicates"),
    ).withColumn("batch_valid", F.col("steam_valid") & F.col("gog_valid") & F.col("no_duplicates"))

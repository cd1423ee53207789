"""Load reconciliation: where every input record of a store's load went.

Per store, three one-pass aggregates -- over the flattened rows, over the
validated deduplicated rows, and over the KEY-deduplicated accepted rows
flagged against the stored table -- give all counts; they are combined as
scalar subqueries.  Run it on materialised views so the landed documents are
parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_engine.operators import compare, gog, steam
from catalog_engine.operators.compare import KEY
from catalog_engine.plans.stores import StoreViews

COLUMNS = ["store", "n_input", "n_filtered", "n_dedup", "n_rejected", "n_accepted", "n_key_dups",
           "n_existing", "n_inserted"]


def _counts(df: DataFrame, cond: Column) -> Column:
    """(all rows, rows meeting ``cond``) of ``df`` as one struct subquery."""
    return df.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count_if(cond).alias("k"))).scalar()


def flag_stored(keyed: DataFrame, stored: DataFrame) -> DataFrame:
    """Adds ``_stored``: the row's KEY (NULL equal to NULL) or game id is
    already in ``stored``.  Left joins against the distinct stored keys and
    ids keep every row."""
    keys = stored.select(*KEY).distinct().withColumn("_k", F.lit(True)).alias("f")
    ids = stored.select(F.col("game_id").alias("_id")).distinct().withColumn("_i", F.lit(True))
    on = F.lit(True)
    for k in KEY:
        on = on & F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}"))
    flagged = keyed.alias("c").join(keys, on, "left").select("c.*", "f._k")
    flagged = flagged.join(ids, flagged["game_id"] == ids["_id"], "left")
    return flagged.withColumn("_stored", F.coalesce("_k", F.lit(False)) | F.coalesce("_i", F.lit(False)))


def _store_counts(store: str, flat: DataFrame, clean: Column, checked: DataFrame,
                  accepted_conformed: DataFrame, stored: DataFrame) -> DataFrame:
    inputs = _counts(flat, clean)
    games = _counts(checked, F.col("is_valid"))
    keyed = _counts(flag_stored(compare.key_dedup(accepted_conformed), stored), ~F.col("_stored"))
    n_input, n_clean = inputs["n"], inputs["k"]
    n_games, n_accepted = games["n"], games["k"]
    n_keyed, n_new = keyed["n"], keyed["k"]
    return checked.sparkSession.range(1).select(
        F.lit(store).alias("store"),
        n_input.alias("n_input"),
        (n_input - n_clean).alias("n_filtered"),
        (n_clean - n_games).alias("n_dedup"),
        (n_games - n_accepted).alias("n_rejected"),
        n_accepted.alias("n_accepted"),
        (n_accepted - n_keyed).alias("n_key_dups"),
        (n_keyed - n_new).alias("n_existing"),
        n_new.alias("n_inserted"),
    )


def reconciliation(views: StoreViews, prior: DataFrame) -> DataFrame:
    """One row per store accounting for every flattened input record."""
    s = views.settings
    as_of = F.lit(s.as_of.isoformat()).cast("date")
    steam_clean = ((F.col("price") > 0) & ~F.col("is_free") & F.col("release_date").isNotNull()
                   & (F.col("release_date") <= as_of) & F.col("steam_game_id").isNotNull())
    gog_clean = (F.col("final_price") > 0) & (F.col("state") == "active") & F.col("id").isNotNull()
    st = _store_counts(
        steam.STORE, views.steam_flat, steam_clean, views.steam_checked,
        steam.conform(views.steam_checked.where("is_valid"), s.link_prefix),
        prior.where(F.col("store") == steam.STORE))
    gg = _store_counts(
        gog.STORE, views.gog_flat, gog_clean, views.gog_checked, gog.conform(views.gog_checked.where("is_valid")),
        prior.where(F.col("store") == gog.STORE))
    return st.unionByName(gg)

"""Every report keeps its key unique on the tables with nulls, repeated rows
and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from catalog_engine import jobs

KEYS = {
    "steam_dedup": ["steam_game_id"], "steam_project": ["steam_game_id"], "steam_conform": ["game_id"],
    "gog_dedup": ["id"], "gog_project": ["id"], "gog_conform": ["game_id"], "gog_page_plan": ["page"],
    "parse_price_text": ["price_text"], "parse_steam_date": ["date_text"], "money_amount": ["amount_text"],
    "parse_gog_date": ["date_text"], "validate_date": ["date_text"], "non_blank": ["name_text"],
    "json_type_check": ["submission_id"], "records_to_table": ["submission_id"],
    "duplicate_ids": ["id"], "union_store_ids": ["store", "id"], "extract_counts": ["store", "page"],
    "catalog_comparison": ["game_id"], "first_match": ["game_id"], "available_on_both": ["game_id"],
    "steam_exclusive": ["game_id"], "gog_exclusive": ["game_id"], "unified_catalog": ["game_id"],
    "availability_status": ["platform", "game_id"], "title_availability": ["name"],
    "catalog_list": ["game_id"], "catalog_page": ["item_pos"], "game_by_id": ["store", "game_id"],
    "title_search": ["store", "game_id"], "availability_counts": ["platform", "game_status"],
    "comparison_lookup_batch": ["request_id"], "cross_store_prices": ["game_id"],
    "key_near_misses": ["steam_game_id", "gog_game_id"], "publisher_availability": ["publisher"],
    "known_id_conflicts": ["store", "game_id"], "search_log": ["search_id"], "zero_result_searches": ["term"],
    "top_search_terms": ["rank_no"], "approx_top_search_terms": ["term"], "approx_daily_searchers": ["event_day"],
    "price_history": ["store", "game_id", "price", "currency"], "late_landings": ["fetch_day"],
}


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    key = KEYS[name]
    dup = df.groupBy(*key).count().where(F.col("count") > 1)
    assert dup.count() == 0, dup.limit(5).collect()

-- uses: steam_flat, steam_games, gog_flat, gog_games, catalog_titles
SELECT search_id, user_id, search_query, search_datetime, search_results_count FROM search_log

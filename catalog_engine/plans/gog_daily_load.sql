-- uses: steam_flat, gog_flat, date_texts_both, date_check, steam_checked, gog_checked, inserts
SELECT game_id, game_title, developer, publisher, game_release_date, final_price, stage_record_loaded_datetime
FROM prior_games WHERE store = 'gog'
UNION ALL
SELECT game_id, game_title, developer, publisher, game_release_date, final_price,
       TIMESTAMP '2026-06-01 06:00:00'
FROM gog_inserted

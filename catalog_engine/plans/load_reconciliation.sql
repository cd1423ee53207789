-- uses: steam_flat, gog_flat, date_texts_both, date_check, steam_checked, gog_checked, inserts
SELECT store, n_input, n_input - n_clean AS n_filtered, n_clean - n_games AS n_dedup,
       n_games - n_accepted AS n_rejected, n_accepted, n_accepted - n_keyed AS n_key_dups,
       n_keyed - n_inserted AS n_existing, n_inserted
FROM (
    SELECT 'steam' AS store,
           (SELECT count(*) FROM steam_flat) AS n_input,
           (SELECT count(*) FROM steam_flat WHERE price > 0 AND NOT is_free AND release_date IS NOT NULL
                AND release_date <= DATE '2026-06-01' AND steam_game_id IS NOT NULL) AS n_clean,
           (SELECT count(*) FROM steam_games_checked) AS n_games,
           (SELECT count(*) FROM steam_games_checked WHERE failed_field IS NULL) AS n_accepted,
           (SELECT count(*) FROM steam_acc_keyed) AS n_keyed,
           (SELECT count(*) FROM steam_inserted) AS n_inserted
    UNION ALL
    SELECT 'gog',
           (SELECT count(*) FROM gog_flat),
           (SELECT count(*) FROM gog_flat WHERE final_price > 0 AND state = 'active' AND id IS NOT NULL),
           (SELECT count(*) FROM gog_games_checked),
           (SELECT count(*) FROM gog_games_checked WHERE failed_field IS NULL),
           (SELECT count(*) FROM gog_acc_keyed),
           (SELECT count(*) FROM gog_inserted)
)

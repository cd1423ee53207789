-- uses: steam_flat, gog_flat, date_texts_both, date_check, steam_checked, gog_checked
SELECT steam_valid, gog_valid, no_duplicates, steam_valid AND gog_valid AND no_duplicates AS batch_valid
FROM (SELECT (SELECT count(*) FROM steam_games_checked WHERE failed_field IS NOT NULL) = 0 AS steam_valid,
             (SELECT count(*) FROM gog_games_checked WHERE failed_field IS NOT NULL) = 0 AS gog_valid,
             NOT EXISTS (SELECT id FROM (SELECT CAST(steam_game_id AS VARCHAR) AS id FROM steam_games_checked
                                         UNION ALL SELECT id FROM gog_games_checked)
                         GROUP BY id HAVING count(*) > 1) AS no_duplicates)

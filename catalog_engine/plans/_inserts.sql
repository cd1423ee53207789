steam_acc_keyed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT CAST(steam_game_id AS VARCHAR) AS game_id, steam_game_name AS game_title, developer, publisher,
               release_date AS game_release_date, price AS final_price,
               row_number() OVER (PARTITION BY steam_game_name, developer, publisher, release_date
                                  ORDER BY CAST(steam_game_id AS VARCHAR)) AS rn
        FROM steam_games_checked WHERE failed_field IS NULL)
    WHERE rn = 1
),
gog_acc_keyed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id AS game_id, title AS game_title, developer, publisher, release_date AS game_release_date,
               final_price,
               row_number() OVER (PARTITION BY title, developer, publisher, release_date ORDER BY id) AS rn
        FROM gog_games_checked WHERE failed_field IS NULL)
    WHERE rn = 1
),
steam_inserted AS (
    SELECT k.* FROM steam_acc_keyed k
    WHERE NOT EXISTS (SELECT 1 FROM prior_games p WHERE p.store = 'steam'
                        AND p.game_title IS NOT DISTINCT FROM k.game_title
                        AND p.developer IS NOT DISTINCT FROM k.developer
                        AND p.publisher IS NOT DISTINCT FROM k.publisher
                        AND p.game_release_date IS NOT DISTINCT FROM k.game_release_date)
      AND NOT EXISTS (SELECT 1 FROM prior_games p WHERE p.store = 'steam' AND p.game_id = k.game_id)
),
gog_inserted AS (
    SELECT k.* FROM gog_acc_keyed k
    WHERE NOT EXISTS (SELECT 1 FROM prior_games p WHERE p.store = 'gog'
                        AND p.game_title IS NOT DISTINCT FROM k.game_title
                        AND p.developer IS NOT DISTINCT FROM k.developer
                        AND p.publisher IS NOT DISTINCT FROM k.publisher
                        AND p.game_release_date IS NOT DISTINCT FROM k.game_release_date)
      AND NOT EXISTS (SELECT 1 FROM prior_games p WHERE p.store = 'gog' AND p.game_id = k.game_id)
)

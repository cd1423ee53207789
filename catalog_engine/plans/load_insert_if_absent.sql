-- uses: steam_flat, steam_games, steam_conformed
SELECT k.game_id, k.game_title, k.developer, k.publisher, k.game_release_date, k.final_price
FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY game_title, developer, publisher, game_release_date
                                       ORDER BY game_id) AS rn
          FROM steam_conformed) WHERE rn = 1) k
WHERE NOT EXISTS (SELECT 1 FROM prior_games p WHERE p.store = 'steam'
                    AND p.game_title IS NOT DISTINCT FROM k.game_title
                    AND p.developer IS NOT DISTINCT FROM k.developer
                    AND p.publisher IS NOT DISTINCT FROM k.publisher
                    AND p.game_release_date IS NOT DISTINCT FROM k.game_release_date)
  AND NOT EXISTS (SELECT 1 FROM prior_games p WHERE p.store = 'steam' AND p.game_id = k.game_id)

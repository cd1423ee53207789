-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed
SELECT c.store, c.game_id, any_value(c.game_title) AS current_title, min(p.game_title) AS stored_title
FROM (SELECT 'steam' AS store, * FROM steam_conformed UNION ALL BY NAME SELECT 'gog' AS store, * FROM gog_conformed) c
JOIN prior_games p ON p.store = c.store AND p.game_id = c.game_id
GROUP BY c.store, c.game_id
HAVING NOT bool_or(p.game_title IS NOT DISTINCT FROM c.game_title
                   AND p.developer IS NOT DISTINCT FROM c.developer
                   AND p.publisher IS NOT DISTINCT FROM c.publisher
                   AND p.game_release_date IS NOT DISTINCT FROM c.game_release_date)

-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed
SELECT store, game_title, developer, publisher, game_release_date, count(*) AS n_ids, min(game_id) AS kept_id,
       max(game_id) AS max_id
FROM (SELECT 'steam' AS store, * FROM steam_conformed UNION ALL BY NAME SELECT 'gog' AS store, * FROM gog_conformed)
GROUP BY store, game_title, developer, publisher, game_release_date
HAVING count(*) > 1

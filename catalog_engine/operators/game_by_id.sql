-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed
SELECT DISTINCT p.store, p.game_id, l.game_title AS name, l.final_price AS price
FROM prior_games p
JOIN (SELECT 'steam' AS store, game_id, game_title, final_price FROM steam_conformed
      UNION ALL SELECT 'gog', game_id, game_title, final_price FROM gog_conformed) l
  ON p.store = l.store AND p.game_id = l.game_id

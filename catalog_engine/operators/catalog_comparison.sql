-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed, keyed
SELECT s.game_id, s.game_title AS steam_game_title, s.store_link AS steam_link,
       g.game_title AS gog_game_title, g.store_link AS gog_link
FROM steam_keyed s
LEFT JOIN gog_keyed g
  ON s.game_title = g.game_title AND s.developer = g.developer AND s.publisher = g.publisher
 AND s.game_release_date = g.game_release_date

-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed, keyed
SELECT s.game_id, s.game_title, s.developer, s.publisher, s.game_release_date
FROM steam_keyed s SEMI JOIN gog_keyed g
  ON s.game_title = g.game_title AND s.developer = g.developer AND s.publisher = g.publisher
 AND s.game_release_date = g.game_release_date

-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed, keyed
SELECT g.game_id, g.game_title, g.developer, g.publisher, g.game_release_date
FROM gog_keyed g ANTI JOIN steam_keyed s
  ON s.game_title = g.game_title AND s.developer = g.developer AND s.publisher = g.publisher
 AND s.game_release_date = g.game_release_date

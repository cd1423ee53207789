-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed
SELECT game_id, steam_game_title, steam_link, gog_game_title, gog_link
FROM (
    SELECT s.game_id, s.game_title AS steam_game_title, s.store_link AS steam_link,
           g.game_title AS gog_game_title, g.store_link AS gog_link,
           row_number() OVER (PARTITION BY s.game_title, s.developer, s.publisher, s.game_release_date
                              ORDER BY s.game_id, g.game_id NULLS LAST) AS rn
    FROM steam_conformed s
    LEFT JOIN gog_conformed g
      ON s.game_title = g.game_title AND s.developer = g.developer AND s.publisher = g.publisher
     AND s.game_release_date = g.game_release_date
)
WHERE rn = 1

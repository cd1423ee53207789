-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed, keyed
SELECT r.request_id, c.game_id IS NOT NULL AS found, c.game_id, c.steam_game_title, c.steam_link,
       c.gog_game_title, c.gog_link
FROM (SELECT *, CASE WHEN regexp_full_match(game_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND left(game_release_date, 4) <> '0000'
                     THEN TRY(CAST(game_release_date AS DATE)) END AS req_date
      FROM lookup_requests) r
LEFT JOIN (
    SELECT s.game_id, s.game_title AS steam_game_title, s.store_link AS steam_link,
           g.game_title AS gog_game_title, g.store_link AS gog_link,
           s.game_title, s.developer, s.publisher, s.game_release_date
    FROM steam_keyed s LEFT JOIN gog_keyed g
      ON s.game_title = g.game_title AND s.developer = g.developer AND s.publisher = g.publisher
     AND s.game_release_date = g.game_release_date
) c ON r.game_title = c.game_title AND r.developer = c.developer AND r.publisher = c.publisher
   AND r.req_date = c.game_release_date

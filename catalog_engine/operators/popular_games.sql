-- uses: steam_flat, steam_games, gog_flat, gog_games, conformed_full
SELECT CAST(row_number() OVER (ORDER BY n_lookups DESC, game_title, game_id) AS INTEGER) AS rank_no,
       game_id, game_title,
       CASE WHEN on_steam AND on_gog THEN 'Available on Steam and GOG'
            WHEN on_steam THEN 'Available only on Steam' ELSE 'Available only on GOG' END AS availability,
       n_lookups
FROM (SELECT u.game_id, u.game_title, u.on_steam, u.on_gog, count(*) AS n_lookups
      FROM unified u
      JOIN lookup_requests r
        ON r.game_title = u.game_title AND r.developer = u.developer AND r.publisher = u.publisher
       AND r.game_release_date = strftime(u.game_release_date, '%Y-%m-%d')
      GROUP BY ALL)
ORDER BY rank_no
LIMIT 20

-- uses: steam_flat, steam_games, gog_flat, gog_games, conformed_full
SELECT publisher, count(*) FILTER (WHERE on_steam AND NOT on_gog) AS n_steam_only,
       count(*) FILTER (WHERE on_gog AND NOT on_steam) AS n_gog_only,
       count(*) FILTER (WHERE on_steam AND on_gog) AS n_both
FROM unified WHERE publisher IS NOT NULL GROUP BY publisher

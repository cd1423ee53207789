-- uses: steam_flat, steam_games, gog_flat, gog_games
SELECT n.name,
       n.name IN (SELECT steam_game_name FROM steam_games) AS on_steam,
       n.name IN (SELECT title FROM gog_games WHERE title IS NOT NULL) AS on_gog
FROM (SELECT DISTINCT game_title AS name FROM lookup_requests WHERE game_title IS NOT NULL) n

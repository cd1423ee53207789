-- uses: steam_flat, steam_games, gog_flat, gog_games
SELECT 'steam' AS store, CAST(steam_game_id AS VARCHAR) AS id FROM steam_games
UNION ALL
SELECT 'gog', id FROM gog_games

-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed, keyed, status
SELECT platform, game_status, count(*) AS n FROM status GROUP BY platform, game_status

-- uses: steam_flat, steam_games, gog_flat, gog_games, conformed_full
SELECT * FROM gog_full

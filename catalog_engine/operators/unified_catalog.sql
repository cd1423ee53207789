-- uses: steam_flat, steam_games, gog_flat, gog_games, conformed_full
SELECT * EXCLUDE (on_steam, on_gog) FROM unified

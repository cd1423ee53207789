-- uses: steam_flat, steam_games
SELECT steam_game_id, price, steam_game_name, developer, publisher, release_date, genre1_id, genre1_name
FROM steam_games

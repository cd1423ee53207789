-- uses: steam_flat, steam_games
SELECT steam_game_id, steam_game_name, price, developer, publisher, genre1_id, genre1_name, release_date,
       required_age, on_windows_pc_platform, on_apple_mac_platform, on_linux_platform
FROM steam_games

-- uses: steam_flat
SELECT app_id, fetched_at, steam_game_id, steam_game_name, price, is_free, release_date, developer, publisher,
       genre1_id, genre1_name, required_age, on_windows_pc_platform, on_apple_mac_platform, on_linux_platform
FROM steam_flat

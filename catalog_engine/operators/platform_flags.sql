-- uses: steam_flat
SELECT app_id, fetched_at, on_windows_pc_platform, on_apple_mac_platform, on_linux_platform FROM steam_flat

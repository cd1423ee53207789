-- uses: steam_flat, date_texts_steam, date_check, steam_checked
SELECT app_id, fetched_at, steam_game_id, failed_field IS NULL AS is_valid, failed_field FROM steam_checked

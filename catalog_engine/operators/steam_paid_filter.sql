-- uses: steam_flat
SELECT app_id, fetched_at, steam_game_id, steam_game_name, price, is_free, release_date
FROM steam_flat WHERE price > 0 AND NOT is_free

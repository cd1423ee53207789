-- uses: steam_flat
SELECT app_id, fetched_at, steam_game_id, release_date
FROM steam_flat WHERE release_date IS NOT NULL AND release_date <= DATE '2026-06-01'

-- uses: steam_flat
SELECT app_id, fetched_at, genre1_id, genre1_name FROM steam_flat

-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed, keyed, status
SELECT 'stats-2026-06-01' AS stat_id,
       count(*) FILTER (WHERE platform = 'Steam') AS total_steam_games,
       count(*) FILTER (WHERE platform = 'GOG') AS total_gog_games,
       count(*) FILTER (WHERE platform = 'Steam' AND is_drm_free = 'Yes') AS games_with_drm_free_gog_version,
       TIMESTAMP '2026-06-01 06:00:00' AS load_datetime
FROM status

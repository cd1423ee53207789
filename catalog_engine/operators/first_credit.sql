-- uses: steam_flat, gog_flat
SELECT 'steam' AS store, app_id AS record_id, developer, publisher FROM steam_flat
UNION ALL
SELECT 'gog', id, developer, publisher FROM gog_flat

-- uses: steam_flat, gog_flat
SELECT p.store, p.game_id,
       CASE WHEN e.game_id IS NULL THEN 'unknown' WHEN e.on_sale THEN 'on sale' ELSE 'delisted' END AS sale_state,
       e.fetched_at AS seen_at
FROM (SELECT DISTINCT store, game_id FROM prior_games WHERE store IN ('steam', 'gog')) p
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY store, game_id ORDER BY fetched_at DESC, on_sale DESC) AS rn
    FROM (SELECT 'steam' AS store, app_id AS game_id, fetched_at,
                 coalesce(json_type(entry, '$.success') = 'BOOLEAN'
                          AND json_extract_string(entry, '$.success') = 'true', false) AS on_sale
          FROM steam_env WHERE json_type(entry) = 'OBJECT'
          UNION ALL
          SELECT 'gog', json_extract_string(product, '$.id'), fetched_at,
                 coalesce(json_extract_string(product, '$.productState') = 'active', false)
          FROM gog_products)
) e ON e.store = p.store AND e.game_id = p.game_id AND e.rn = 1

-- uses: steam_flat, gog_flat
SELECT store, game_id, price, currency, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT fetched_at) AS n_fetches
FROM (SELECT 'steam' AS store, CAST(steam_game_id AS VARCHAR) AS game_id, price, 'USD' AS currency, fetched_at
      FROM steam_flat WHERE steam_game_id IS NOT NULL AND price_text IS NOT NULL AND price IS NOT NULL
      UNION ALL
      SELECT 'gog', id, final_price, currency, fetched_at FROM gog_flat
      WHERE id IS NOT NULL AND final_price IS NOT NULL)
GROUP BY store, game_id, price, currency

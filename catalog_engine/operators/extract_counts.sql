-- uses: steam_flat, steam_games, gog_flat
SELECT 'gog' AS store, p.page, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT page FROM gog_read) p
LEFT JOIN (SELECT page, count(DISTINCT id) AS n FROM gog_flat
           WHERE final_price > 0 AND state = 'active' AND id IS NOT NULL GROUP BY page) c ON p.page = c.page
UNION ALL
SELECT 'steam', CAST(NULL AS BIGINT), count(*) FROM steam_games

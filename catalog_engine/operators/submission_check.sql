-- uses: steam_flat, gog_flat, submission_fields, date_check, submission_verdicts
, submitted AS (
    SELECT v.submission_id, v.store_norm AS store, v.game_id, s.name, s.price, d.parsed_date AS release_date,
           CASE WHEN json_type(f.p, '$.developer') = 'VARCHAR' THEN json_extract_string(f.p, '$.developer') END AS developer
    FROM submission_verdicts v JOIN sub_typed s USING (submission_id) JOIN sub_fields f USING (submission_id)
    LEFT JOIN date_check d ON s.date_text = d.date_text AND s.date_t = 'VARCHAR'
    WHERE v.accepted
),
records AS (
    SELECT DISTINCT 'steam' AS store, CAST(steam_game_id AS VARCHAR) AS game_id, steam_game_name AS name, price,
           CAST(json_extract_string(data, '$.price_overview.initial') AS DOUBLE) / 100 AS full_price, developer, release_date
    FROM steam_flat
    UNION
    SELECT 'gog', id, title, final_price, original_price, developer, release_date FROM gog_flat
),
compared AS (
    SELECT s.submission_id, s.store, s.game_id, count(r.store) AS n,
           bool_or(s.name = r.name) FILTER (s.name <> 'N/A' AND r.name NOT IN ('', 'N/A')) AS name,
           bool_or(coalesce(s.price = r.price, false) OR coalesce(s.price = r.full_price, false))
               FILTER (coalesce(r.price, r.full_price) IS NOT NULL) AS price,
           bool_or(s.developer = r.developer) FILTER (s.developer NOT IN ('', 'N/A') AND r.developer NOT IN ('', 'N/A')) AS developer,
           bool_or(s.release_date = r.release_date) AS release_date
    FROM submitted s LEFT JOIN records r ON s.store = r.store AND s.game_id = r.game_id
    GROUP BY ALL
),
judged AS (
    SELECT *, list_filter([CASE WHEN NOT name THEN 'name' END, CASE WHEN NOT price THEN 'price' END,
                           CASE WHEN NOT developer THEN 'developer' END,
                           CASE WHEN NOT release_date THEN 'release_date' END], lambda f: f IS NOT NULL) AS differing
    FROM compared
)
SELECT submission_id, store, game_id,
       CASE WHEN n = 0 THEN 'unknown' WHEN len(differing) > 0 THEN 'contradicted' ELSE 'confirmed' END AS verdict, differing
FROM judged

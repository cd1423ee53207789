-- uses: steam_flat, gog_flat
, documents AS (
    SELECT 'steam' AS store, row_number() OVER () AS n, fetched_at, data AS doc FROM steam_unwrapped WHERE json_type(data) = 'OBJECT'
    UNION ALL
    SELECT 'gog', row_number() OVER (), fetched_at, product FROM gog_products WHERE json_type(product) = 'OBJECT'
),
members AS (
    SELECT d.store, d.n, CAST(d.fetched_at AS DATE) AS day,
           replace(regexp_replace(substr(t.fullkey, 3), '\[[0-9]+\]', '[]', 'g'), '"', '') AS path,
           CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
                       WHEN 'DOUBLE' THEN 'number' ELSE lower(t.type) END AS json_type
    FROM documents d, json_tree(d.doc) t
    WHERE t.parent IS NOT NULL
)
SELECT store, path, json_type, count(DISTINCT n) AS n_documents, min(day) AS first_day, max(day) AS last_day
FROM members
GROUP BY ALL

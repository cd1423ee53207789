date_texts AS (
    SELECT release_text AS date_text FROM steam_flat
    UNION ALL
    SELECT json_extract_string(product, '$.releaseDate') FROM gog_products
    UNION ALL
    SELECT json_extract_string(p, '$.release_date')
    FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS p FROM submissions)
    WHERE json_type(p, '$.release_date') = 'VARCHAR'
)

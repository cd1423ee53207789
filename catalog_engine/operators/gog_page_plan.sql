-- uses: gog_flat
SELECT CAST(generate_series AS BIGINT) AS page
FROM (SELECT coalesce(max(n) FILTER (WHERE rk = 1), 0) AS n
      FROM (SELECT CAST(json_extract_string(body, '$.productCount') AS BIGINT) AS n,
                   row_number() OVER (ORDER BY fetched_at DESC,
                                      CAST(json_extract_string(body, '$.productCount') AS BIGINT) DESC) AS rk
            FROM gog_read WHERE json_type(body, '$.productCount') IN ('UBIGINT', 'BIGINT'))),
     generate_series(1, n // 48 + 1)
WHERE n > 0

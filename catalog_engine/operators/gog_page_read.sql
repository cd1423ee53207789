-- uses: gog_flat
SELECT page, fetched_at, file_name,
       CAST(coalesce(CASE WHEN json_type(body, '$.products') = 'ARRAY'
                          THEN json_array_length(body, '$.products') END, 0) AS INTEGER) AS n_products
FROM gog_read

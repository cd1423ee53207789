-- uses: gog_flat
SELECT page, fetched_at, item_pos, json_extract_string(product, '$.id') AS id,
       json_extract_string(product, '$.title') AS title
FROM gog_products

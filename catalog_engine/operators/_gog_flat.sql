gog_read AS (
    SELECT page, fetched_at, file_name, body
    FROM gog_pages
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
gog_products AS (
    SELECT r.page, r.fetched_at, r.file_name,
           CAST(p.key AS INTEGER) AS item_pos, p.value AS product
    FROM gog_read r, json_each(r.body, '$.products') p
    WHERE json_type(r.body, '$.products') = 'ARRAY'
),
gog_flat AS (
    SELECT page, fetched_at, file_name, item_pos,
           json_extract_string(product, '$.id') AS id,
           json_extract_string(product, '$.title') AS title,
           json_extract_string(product, '$.releaseDate') AS release_text,
           json_extract_string(product, '$.storeReleaseDate') AS store_release_text,
           json_extract_string(product, '$.price.finalMoney.amount') AS final_text,
           json_extract_string(product, '$.price.baseMoney.amount') AS base_text,
           json_extract_string(product, '$.price.discount') AS discount_text,
           json_extract_string(product, '$.price.discountAmount') AS discount_amount_text,
           json_extract_string(product, '$.price.currency') AS currency,
           json_extract_string(product, '$.productState') AS state,
           json_extract_string(product, '$.storeLink') AS link,
           json_extract_string(product, '$.developers[0]') AS developer,
           json_extract_string(product, '$.publishers[0]') AS publisher,
           json_extract_string(product, '$.operatingSystems[0]') AS os1,
           json_extract_string(product, '$.operatingSystems[1]') AS os2,
           json_extract_string(product, '$.operatingSystems[2]') AS os3,
           CASE WHEN regexp_full_match(json_extract_string(product, '$.price.finalMoney.amount'), '[0-9]+(\.[0-9]+)?')
                THEN CAST(json_extract_string(product, '$.price.finalMoney.amount') AS DOUBLE) END AS final_price,
           CASE WHEN regexp_full_match(json_extract_string(product, '$.price.baseMoney.amount'), '[0-9]+(\.[0-9]+)?')
                THEN CAST(json_extract_string(product, '$.price.baseMoney.amount') AS DOUBLE) END AS original_price,
           CASE WHEN regexp_full_match(json_extract_string(product, '$.releaseDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND left(json_extract_string(product, '$.releaseDate'), 4) <> '0000'
                THEN TRY(CAST(json_extract_string(product, '$.releaseDate') AS DATE)) END AS release_date,
           CASE WHEN regexp_full_match(json_extract_string(product, '$.storeReleaseDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND left(json_extract_string(product, '$.storeReleaseDate'), 4) <> '0000'
                THEN TRY(CAST(json_extract_string(product, '$.storeReleaseDate') AS DATE)) END AS store_release_date,
           product
    FROM gog_products
)

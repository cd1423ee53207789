-- uses: gog_flat
SELECT page, item_pos, id, title, release_date, store_release_date, final_price, original_price,
       CASE WHEN discount_text IS NULL OR discount_text = '' THEN 0.0
            WHEN regexp_full_match(discount_text, '[0-9]+(\.[0-9]+)?') THEN CAST(discount_text AS DOUBLE) END
           AS discount_pct,
       CASE WHEN discount_amount_text IS NULL OR discount_amount_text = '' THEN 0.0
            WHEN regexp_full_match(discount_amount_text, '[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_text AS DOUBLE) END
           AS discount_amount,
       currency, state, link, developer, publisher, os1, os2, os3,
       json_extract_string(product, '$.tags[0]') AS tag1, json_extract_string(product, '$.tags[1]') AS tag2,
       json_extract_string(product, '$.tags[2]') AS tag3, json_extract_string(product, '$.tags[3]') AS tag4,
       json_extract_string(product, '$.tags[4]') AS tag5, json_extract_string(product, '$.tags[5]') AS tag6,
       json_extract_string(product, '$.tags[6]') AS tag7, json_extract_string(product, '$.tags[7]') AS tag8,
       json_extract_string(product, '$.tags[8]') AS tag9, json_extract_string(product, '$.tags[9]') AS tag10
FROM gog_flat

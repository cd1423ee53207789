-- uses: gog_flat
SELECT page, item_pos, id,
       CASE WHEN discount_text IS NULL OR discount_text = '' THEN 0.0
            WHEN regexp_full_match(discount_text, '[0-9]+(\.[0-9]+)?') THEN CAST(discount_text AS DOUBLE) END
           AS discount_pct,
       CASE WHEN discount_amount_text IS NULL OR discount_amount_text = '' THEN 0.0
            WHEN regexp_full_match(discount_amount_text, '[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_text AS DOUBLE) END
           AS discount_amount
FROM gog_flat

-- uses: gog_flat
SELECT amount_text,
       CASE WHEN regexp_full_match(amount_text, '[0-9]+(\.[0-9]+)?') THEN CAST(amount_text AS DOUBLE) END AS amount
FROM (SELECT final_text AS amount_text FROM gog_flat UNION SELECT base_text FROM gog_flat)
WHERE amount_text IS NOT NULL

-- uses: gog_flat
SELECT date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND left(date_text, 4) <> '0000'
            THEN TRY(CAST(date_text AS DATE)) END AS parsed_date
FROM (SELECT release_text AS date_text FROM gog_flat UNION SELECT store_release_text FROM gog_flat)
WHERE date_text IS NOT NULL

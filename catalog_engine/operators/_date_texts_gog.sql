date_texts AS (SELECT release_text AS date_text FROM gog_flat)

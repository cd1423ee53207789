date_texts AS (SELECT release_text AS date_text FROM steam_flat UNION ALL SELECT release_text FROM gog_flat)

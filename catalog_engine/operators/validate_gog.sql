-- uses: gog_flat, date_texts_gog, date_check, gog_checked
SELECT page, item_pos, id, failed_field IS NULL AS is_valid, failed_field FROM gog_checked

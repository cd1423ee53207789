-- uses: gog_flat
SELECT page, item_pos, id, os1, os2, os3 FROM gog_flat

-- uses: gog_flat
SELECT page, id, title, final_price FROM gog_flat WHERE final_price > 0 AND state = 'active'

-- uses: gog_flat
SELECT page, item_pos, id, title, final_price, state FROM gog_flat WHERE final_price > 0 AND state = 'active'

-- uses: steam_flat, gog_flat, date_texts_both, date_check, steam_checked, gog_checked, inserts
SELECT game_id, game_title, developer, publisher, game_release_date FROM gog_inserted

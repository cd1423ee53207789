-- uses: gog_flat, gog_games
SELECT id, final_price, title, developer, publisher, release_date FROM gog_games

-- uses: steam_flat, steam_games, steam_conformed
SELECT game_id, game_title, final_price, store_link FROM steam_conformed

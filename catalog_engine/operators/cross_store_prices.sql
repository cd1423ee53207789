-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed, keyed
SELECT game_id, steam_price, gog_price, gog_currency, diff,
       CASE WHEN diff < 0 THEN 'gog' WHEN diff > 0 THEN 'steam' WHEN diff = 0 THEN 'same' END AS cheaper
FROM (
    SELECT s.game_id, s.final_price AS steam_price, g.final_price AS gog_price, g.price_currency AS gog_currency,
           CASE WHEN g.price_currency = 'USD' THEN g.final_price - s.final_price END AS diff
    FROM steam_keyed s JOIN gog_keyed g
      ON s.game_title = g.game_title AND s.developer = g.developer AND s.publisher = g.publisher
     AND s.game_release_date = g.game_release_date
)

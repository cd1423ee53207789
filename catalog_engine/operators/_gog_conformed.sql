gog_conformed AS (
    SELECT id AS game_id, title AS game_title, release_date AS game_release_date,
           final_price, link AS store_link, developer, publisher, currency AS price_currency
    FROM gog_games
)

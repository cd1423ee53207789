steam_conformed AS (
    SELECT CAST(steam_game_id AS VARCHAR) AS game_id,
           steam_game_name AS game_title,
           release_date AS game_release_date,
           price AS final_price,
           'https://shop-a.example.invalid/app/' || CAST(steam_game_id AS VARCHAR) AS store_link,
           developer, publisher,
           'USD' AS price_currency
    FROM steam_games
)

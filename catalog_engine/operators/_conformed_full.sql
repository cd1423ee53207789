steam_full AS (
    SELECT CAST(steam_game_id AS VARCHAR) AS game_id, steam_game_name AS game_title,
           release_date AS game_release_date, CAST(NULL AS DATE) AS store_release_date,
           price AS final_price, CAST(NULL AS DOUBLE) AS original_price,
           CAST(NULL AS DOUBLE) AS price_discount_percentage, CAST(NULL AS DOUBLE) AS price_discount_amount,
           'USD' AS price_currency, CAST(NULL AS VARCHAR) AS product_state,
           'https://shop-a.example.invalid/app/' || CAST(steam_game_id AS VARCHAR) AS store_link,
           developer, publisher,
           list_filter([CASE WHEN on_windows_pc_platform = 1 THEN 'windows' END,
                        CASE WHEN on_apple_mac_platform = 1 THEN 'mac' END,
                        CASE WHEN on_linux_platform = 1 THEN 'linux' END], lambda x: x IS NOT NULL) AS operating_systems,
           CASE WHEN genre1_name = 'N/A' THEN CAST([] AS VARCHAR[]) ELSE [genre1_name] END AS tags
    FROM steam_games
),
gog_full AS (
    SELECT id AS game_id, title AS game_title, release_date AS game_release_date, store_release_date,
           final_price, original_price,
           CASE WHEN discount_text IS NULL OR discount_text = '' THEN 0.0
                WHEN regexp_full_match(discount_text, '[0-9]+(\.[0-9]+)?') THEN CAST(discount_text AS DOUBLE) END
               AS price_discount_percentage,
           CASE WHEN discount_amount_text IS NULL OR discount_amount_text = '' THEN 0.0
                WHEN regexp_full_match(discount_amount_text, '[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_text AS DOUBLE) END
               AS price_discount_amount,
           currency AS price_currency, state AS product_state, link AS store_link, developer, publisher,
           list_filter([os1, os2, os3], lambda x: x IS NOT NULL) AS operating_systems,
           list_filter([json_extract_string(product, '$.tags[0]'), json_extract_string(product, '$.tags[1]'),
                        json_extract_string(product, '$.tags[2]'), json_extract_string(product, '$.tags[3]'),
                        json_extract_string(product, '$.tags[4]'), json_extract_string(product, '$.tags[5]'),
                        json_extract_string(product, '$.tags[6]'), json_extract_string(product, '$.tags[7]'),
                        json_extract_string(product, '$.tags[8]'), json_extract_string(product, '$.tags[9]')],
                       lambda x: x IS NOT NULL) AS tags
    FROM gog_games
),
steam_full_keyed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_title, developer, publisher, game_release_date
                                     ORDER BY game_id) AS rn FROM steam_full) WHERE rn = 1
),
gog_full_keyed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_title, developer, publisher, game_release_date
                                     ORDER BY game_id) AS rn FROM gog_full) WHERE rn = 1
),
unified AS (
    SELECT CASE WHEN s.game_id IS NOT NULL THEN 'steam:' || s.game_id ELSE 'gog:' || g.game_id END AS game_id,
           CASE WHEN g.game_id IS NOT NULL THEN g.game_title ELSE s.game_title END AS game_title,
           s.store_link AS steam_link, g.store_link AS gog_link,
           CASE WHEN g.game_id IS NOT NULL THEN g.game_release_date ELSE s.game_release_date END AS game_release_date,
           CASE WHEN g.game_id IS NOT NULL THEN g.store_release_date ELSE s.store_release_date END AS store_release_date,
           CASE WHEN g.game_id IS NOT NULL THEN g.final_price ELSE s.final_price END AS final_price,
           CASE WHEN g.game_id IS NOT NULL THEN g.original_price ELSE s.original_price END AS original_price,
           CASE WHEN g.game_id IS NOT NULL THEN g.price_currency ELSE s.price_currency END AS price_currency,
           CASE WHEN g.game_id IS NOT NULL THEN g.product_state ELSE s.product_state END AS product_state,
           CASE WHEN g.game_id IS NOT NULL THEN g.developer ELSE s.developer END AS developer,
           CASE WHEN g.game_id IS NOT NULL THEN g.publisher ELSE s.publisher END AS publisher,
           CASE WHEN g.game_id IS NOT NULL THEN g.operating_systems ELSE s.operating_systems END AS operating_systems,
           CASE WHEN g.game_id IS NOT NULL THEN g.tags ELSE s.tags END AS tags,
           s.game_id IS NOT NULL AS on_steam, g.game_id IS NOT NULL AS on_gog
    FROM steam_full_keyed s FULL OUTER JOIN gog_full_keyed g
      ON s.game_title = g.game_title AND s.developer = g.developer AND s.publisher = g.publisher
     AND s.game_release_date = g.game_release_date
)

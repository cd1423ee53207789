steam_keyed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_title, developer, publisher, game_release_date
                                     ORDER BY game_id) AS rn
        FROM steam_conformed) WHERE rn = 1
),
gog_keyed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_title, developer, publisher, game_release_date
                                     ORDER BY game_id) AS rn
        FROM gog_conformed) WHERE rn = 1
)

steam_games AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY steam_game_id
                                     ORDER BY price ASC, fetched_at DESC, file_name ASC) AS rn
        FROM steam_flat
        WHERE price > 0 AND NOT is_free
          AND release_date IS NOT NULL AND release_date <= DATE '2026-06-01'
          AND steam_game_id IS NOT NULL
    )
    WHERE rn = 1
)

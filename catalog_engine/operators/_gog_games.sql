gog_games AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY final_price ASC, fetched_at DESC, page ASC, item_pos ASC) AS rn
        FROM gog_flat
        WHERE final_price > 0 AND state = 'active' AND id IS NOT NULL
    )
    WHERE rn = 1
)

steam_checked AS (
    SELECT f.*, CASE
        WHEN steam_game_id IS NULL THEN 'steam_game_id'
        WHEN NOT coalesce(regexp_matches(steam_game_name, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'steam_game_name'
        WHEN price IS NULL OR isnan(price) OR price < 0 THEN 'price'
        WHEN NOT coalesce(d.is_valid, false) THEN 'release_date'
        WHEN NOT coalesce(regexp_matches(developer, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'developer'
        WHEN NOT coalesce(regexp_matches(publisher, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'publisher'
        WHEN NOT coalesce(regexp_full_match(genre1_id, '[0-9]+'), false) THEN 'genre1_id'
        WHEN NOT coalesce(regexp_matches(genre1_name, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'genre1_name'
        WHEN coalesce(json_type(data, '$.platforms.windows'), 'BOOLEAN') <> 'BOOLEAN' THEN 'on_windows_pc_platform'
        WHEN coalesce(json_type(data, '$.platforms.mac'), 'BOOLEAN') <> 'BOOLEAN' THEN 'on_apple_mac_platform'
        WHEN coalesce(json_type(data, '$.platforms.linux'), 'BOOLEAN') <> 'BOOLEAN' THEN 'on_linux_platform'
        END AS failed_field
    FROM steam_flat f LEFT JOIN date_check d ON f.release_text = d.date_text
),
steam_games_checked AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY steam_game_id
                                     ORDER BY price ASC, fetched_at DESC, file_name ASC) AS rn
        FROM steam_checked
        WHERE price > 0 AND NOT is_free
          AND release_date IS NOT NULL AND release_date <= DATE '2026-06-01'
          AND steam_game_id IS NOT NULL
    )
    WHERE rn = 1
)
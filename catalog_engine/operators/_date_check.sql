date_norm AS (
    SELECT date_text,
           regexp_matches(date_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') AS outer_ws,
           regexp_replace(date_text, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS t
    FROM (SELECT DISTINCT date_text FROM date_texts WHERE date_text IS NOT NULL)
),
date_formats AS (
    SELECT date_text, outer_ws,
           CASE WHEN regexp_full_match(t, '[A-Za-z]{3} [0-9]{1,2}, ([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})')
                THEN TRY(make_date(CAST(right(t, 4) AS INTEGER),
                                   list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                                 lower(left(t, 3))),
                                   CAST(regexp_extract(t, ' ([0-9]{1,2}),', 1) AS INTEGER))) END AS f1,
           CASE WHEN regexp_full_match(t, '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY(make_date(CAST(split_part(t, '-', 1) AS INTEGER), CAST(split_part(t, '-', 2) AS INTEGER),
                                   CAST(split_part(t, '-', 3) AS INTEGER))) END AS f2,
           CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})')
                THEN TRY(make_date(CAST(split_part(t, '/', 3) AS INTEGER), CAST(split_part(t, '/', 2) AS INTEGER),
                                   CAST(split_part(t, '/', 1) AS INTEGER))) END AS f3,
           CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})')
                THEN TRY(make_date(CAST(split_part(t, '/', 3) AS INTEGER), CAST(split_part(t, '/', 1) AS INTEGER),
                                   CAST(split_part(t, '/', 2) AS INTEGER))) END AS f4,
           CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})')
                THEN TRY(make_date(CAST(split_part(t, '-', 3) AS INTEGER), CAST(split_part(t, '-', 2) AS INTEGER),
                                   CAST(split_part(t, '-', 1) AS INTEGER))) END AS f5,
           CASE WHEN regexp_full_match(t, '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})/[0-9]{1,2}/[0-9]{1,2}')
                THEN TRY(make_date(CAST(split_part(t, '/', 1) AS INTEGER), CAST(split_part(t, '/', 2) AS INTEGER),
                                   CAST(split_part(t, '/', 3) AS INTEGER))) END AS f6
    FROM date_norm
),
date_check AS (
    SELECT date_text, parsed_date, coalesce(parsed_date <= DATE '2026-06-01', false) AS is_valid
    FROM (SELECT date_text,
                 CASE WHEN NOT outer_ws THEN coalesce(f1, f2, f3, f4, f5, f6) END AS parsed_date
          FROM date_formats)
)

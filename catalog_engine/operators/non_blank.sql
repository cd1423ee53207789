-- uses: steam_flat, gog_flat
SELECT name_text, coalesce(regexp_matches(name_text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) AS is_non_blank
FROM (
    SELECT json_extract_string(data, '$.name') AS name_text FROM steam_unwrapped
    UNION
    SELECT json_extract_string(product, '$.title') FROM gog_products
    UNION
    SELECT json_extract_string(p, CASE s WHEN 'steam' THEN '$.steam_game_name' ELSE '$.gog_game_name' END)
    FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS p,
                 lower(regexp_replace(store, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s FROM submissions)
    WHERE s IN ('steam', 'gog')
      AND json_type(p, CASE s WHEN 'steam' THEN '$.steam_game_name' ELSE '$.gog_game_name' END) = 'VARCHAR'
)
WHERE name_text IS NOT NULL

-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed, keyed
-- lower() maps a word-final capital sigma to the final form, as Spark and Python do
SELECT steam_game_id, gog_game_id,
       CASE WHEN s_date = g_date THEN 'title' WHEN s_title = g_title THEN 'date' ELSE 'both' END AS reason
FROM (
    SELECT s.game_id AS steam_game_id, g.game_id AS gog_game_id, s.game_title AS s_title, g.game_title AS g_title,
           s.game_release_date AS s_date, g.game_release_date AS g_date
    FROM steam_keyed s JOIN gog_keyed g
      ON s.developer = g.developer AND s.publisher = g.publisher
     AND regexp_replace(lower(regexp_replace(s.game_title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '(\pL)σ(\PL|$)', '\1ς\2', 'g')
       = regexp_replace(lower(regexp_replace(g.game_title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '(\pL)σ(\PL|$)', '\1ς\2', 'g')
     AND abs(date_diff('day', s.game_release_date, g.game_release_date)) <= 1
)
WHERE NOT (s_title = g_title AND s_date = g_date)

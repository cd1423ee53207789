-- lower() maps a word-final capital sigma to the final form, as Spark and Python do
SELECT CAST(row_number() OVER (ORDER BY n_searches DESC, term ASC) AS INTEGER) AS rank_no, term, n_searches
FROM (
    SELECT term, count(DISTINCT search_id) AS n_searches
    FROM (SELECT search_id,
                 regexp_replace(lower(regexp_replace(search_query,
                     '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
                     '', 'g')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS term
          FROM searches)
    WHERE term IS NOT NULL AND term <> ''
    GROUP BY term
)
ORDER BY n_searches DESC, term ASC
LIMIT 20

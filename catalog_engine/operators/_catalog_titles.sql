catalog_titles AS (
    SELECT steam_game_name AS title FROM steam_games
    UNION ALL
    SELECT title FROM gog_games
),
search_rows AS (SELECT DISTINCT search_id, user_id, search_query, search_datetime FROM searches),
search_counts AS (
    -- lower() maps a word-final capital sigma to the final form, as Spark and Python do
    SELECT q, count(t.title) AS n
    FROM (SELECT DISTINCT search_query AS q FROM search_rows WHERE search_query IS NOT NULL) qs
    LEFT JOIN catalog_titles t ON contains(regexp_replace(lower(t.title), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), regexp_replace(lower(qs.q), '(\pL)σ(\PL|$)', '\1ς\2', 'g'))
    GROUP BY q
),
search_log AS (
    SELECT s.search_id, s.user_id, s.search_query, s.search_datetime,
           coalesce(c.n, 0) AS search_results_count
    FROM search_rows s LEFT JOIN search_counts c ON s.search_query = c.q
)

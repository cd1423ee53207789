-- uses: steam_flat, steam_games, gog_flat, gog_games
SELECT id, n, seen_before FROM (
    SELECT coalesce(b.id, s.id) AS id, coalesce(b.n, 0) AS n, s.id IS NOT NULL AS seen_before
    FROM (SELECT id, count(*) AS n FROM (
              SELECT CAST(steam_game_id AS VARCHAR) AS id FROM steam_games
              UNION ALL SELECT id FROM gog_games) GROUP BY id) b
    FULL OUTER JOIN (SELECT DISTINCT game_id AS id FROM prior_games) s ON b.id = s.id
) WHERE n > 1 OR seen_before

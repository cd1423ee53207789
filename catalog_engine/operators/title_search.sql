-- uses: steam_flat, steam_games, steam_conformed, gog_flat, gog_games, gog_conformed
-- lower() maps a word-final capital sigma to the final form, as Spark and Python do
SELECT store, game_id, game_title
FROM (SELECT 'steam' AS store, game_id, game_title FROM steam_conformed
      UNION ALL SELECT 'gog', game_id, game_title FROM gog_conformed)
WHERE contains(regexp_replace(lower(game_title), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), regexp_replace(lower('Signal'), '(\pL)σ(\PL|$)', '\1ς\2', 'g'))

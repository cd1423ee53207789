-- uses: gog_flat, gog_games, gog_conformed
SELECT item_pos, game_id, game_title
FROM (SELECT row_number() OVER (ORDER BY game_title COLLATE "binary", game_id) AS item_pos, game_id, game_title
      FROM gog_conformed)
WHERE item_pos BETWEEN 49 AND 96

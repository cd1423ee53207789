status AS (
    SELECT 'Steam' AS platform, s.game_id, s.game_title AS title, s.final_price AS price,
           CASE WHEN m.game_id IS NOT NULL THEN 'Yes' ELSE 'No' END AS is_drm_free,
           s.game_release_date AS release_date,
           CASE WHEN m.game_id IS NOT NULL THEN 'Available on both platforms' ELSE 'Exclusive on Steam' END AS game_status
    FROM steam_keyed s LEFT JOIN gog_keyed m
      ON s.game_title = m.game_title AND s.developer = m.developer AND s.publisher = m.publisher
     AND s.game_release_date = m.game_release_date
    UNION ALL
    SELECT 'GOG', g.game_id, g.game_title, g.final_price, 'Yes', g.game_release_date,
           CASE WHEN m.game_id IS NOT NULL THEN 'Available on both platforms' ELSE 'Exclusive on GOG' END
    FROM gog_keyed g LEFT JOIN steam_keyed m
      ON g.game_title = m.game_title AND g.developer = m.developer AND g.publisher = m.publisher
     AND g.game_release_date = m.game_release_date
)

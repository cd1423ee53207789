steam_ok AS (
    SELECT app_id, body, fetched_at, landed_at, file_name
    FROM steam_responses
    WHERE status = 200
),
steam_env AS (
    SELECT *,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                THEN json_extract(body, '$."' || replace(app_id, '"', '\"') || '"') END AS entry
    FROM steam_ok
),
steam_unwrapped AS (
    SELECT app_id, fetched_at, landed_at, file_name, json_extract(entry, '$.data') AS data
    FROM steam_env
    WHERE json_type(entry) = 'OBJECT'
      AND json_type(entry, '$.success') = 'BOOLEAN'
      AND json_extract_string(entry, '$.success') = 'true'
),
steam_fields AS (
    SELECT app_id, fetched_at, landed_at, file_name, data,
           json_type(data, '$.steam_appid') AS appid_type,
           json_extract_string(data, '$.steam_appid') AS appid_text,
           json_extract_string(data, '$.price_overview.final_formatted') AS price_text,
           replace(json_extract_string(data, '$.price_overview.final_formatted'), '$', '') AS price_bare,
           json_extract_string(data, '$.release_date.date') AS release_text,
           json_type(data, '$.required_age') AS age_type,
           json_extract_string(data, '$.required_age') AS age_text
    FROM steam_unwrapped
),
steam_flat AS (
    SELECT app_id, fetched_at, landed_at, file_name,
           CASE WHEN appid_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(appid_text AS BIGINT)
                WHEN appid_type = 'VARCHAR' AND regexp_full_match(appid_text, '[0-9]+')
                THEN TRY_CAST(appid_text AS BIGINT) END AS steam_game_id,
           coalesce(json_extract_string(data, '$.name'), '') AS steam_game_name,
           price_text,
           CASE WHEN price_text IS NULL THEN 0.0
                WHEN price_bare = '' THEN 0.0
                WHEN regexp_full_match(price_bare, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price_bare AS DOUBLE)
           END AS price,
           coalesce(json_extract_string(data, '$.is_free') = 'true', false) AS is_free,
           release_text,
           CASE WHEN regexp_full_match(release_text, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                     AND right(release_text, 4) <> '0000'
                     AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                       lower(left(release_text, 3))) > 0
                THEN TRY(make_date(CAST(right(release_text, 4) AS INTEGER),
                                   list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                                 lower(left(release_text, 3))),
                                   CAST(regexp_extract(release_text, ' ([0-9]{1,2}),', 1) AS INTEGER))) END
               AS release_date,
           CASE WHEN json_array_length(data, '$.developers') > 0
                THEN json_extract_string(data, '$.developers[0]') ELSE 'N/A' END AS developer,
           CASE WHEN json_array_length(data, '$.publishers') > 0
                THEN json_extract_string(data, '$.publishers[0]') ELSE 'N/A' END AS publisher,
           CASE WHEN json_array_length(data, '$.genres') > 0
                THEN json_extract_string(data, '$.genres[0].id') ELSE 'N/A' END AS genre1_id,
           CASE WHEN json_array_length(data, '$.genres') > 0
                THEN json_extract_string(data, '$.genres[0].description') ELSE 'N/A' END AS genre1_name,
           CASE WHEN age_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(age_text AS INTEGER)
                WHEN age_type = 'VARCHAR' AND regexp_full_match(age_text, '[0-9]+')
                THEN TRY_CAST(age_text AS INTEGER) END AS required_age,
           CASE WHEN json_type(data, '$.platforms.windows') = 'BOOLEAN'
                     AND json_extract_string(data, '$.platforms.windows') = 'true' THEN 1 ELSE 0 END
               AS on_windows_pc_platform,
           CASE WHEN json_type(data, '$.platforms.mac') = 'BOOLEAN'
                     AND json_extract_string(data, '$.platforms.mac') = 'true' THEN 1 ELSE 0 END
               AS on_apple_mac_platform,
           CASE WHEN json_type(data, '$.platforms.linux') = 'BOOLEAN'
                     AND json_extract_string(data, '$.platforms.linux') = 'true' THEN 1 ELSE 0 END
               AS on_linux_platform,
           data
    FROM steam_fields
)

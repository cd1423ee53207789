sub_parsed AS (
    SELECT submission_id, store, payload,
           lower(regexp_replace(store, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS store_norm,
           CASE WHEN json_valid(payload) THEN payload END AS p
    FROM submissions
),
sub_fields AS (
    SELECT submission_id, store_norm, p,
           coalesce(json_type(p) = 'OBJECT', false) AS is_object,
           CASE store_norm WHEN 'steam' THEN '$.steam_game_id' WHEN 'gog' THEN '$.gog_game_id' END AS id_path,
           CASE store_norm WHEN 'steam' THEN '$.steam_game_name' WHEN 'gog' THEN '$.gog_game_name' END AS name_path
    FROM sub_parsed
),
sub_typed AS (
    SELECT submission_id, store_norm, is_object,
           json_type(p, id_path) AS id_t, json_extract_string(p, id_path) AS id_text,
           json_type(p, name_path) AS name_t, json_extract_string(p, name_path) AS name,
           json_type(p, '$.price') AS price_t, TRY_CAST(json_extract_string(p, '$.price') AS DOUBLE) AS price,
           json_type(p, '$.release_date') AS date_t, json_extract_string(p, '$.release_date') AS date_text
    FROM sub_fields
),
date_texts AS (SELECT date_text FROM sub_typed WHERE date_t = 'VARCHAR')

WITH valid AS (
    SELECT submission_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM submissions
),
typed AS (
    SELECT submission_id, payload,
           coalesce(json_type(payload) = 'OBJECT', false) AS ok,
           CASE WHEN json_exists(payload, '$.steam_game_id') THEN '$.steam_game_id'
                ELSE '$.gog_game_id' END AS id_path
    FROM valid
),
kinds AS (
    SELECT submission_id, ok,
           CASE WHEN NOT json_exists(payload, id_path) THEN 'absent'
                ELSE json_type(payload, id_path) END AS id_t,
           json_extract(payload, id_path)::VARCHAR AS id_raw,
           CASE WHEN NOT json_exists(payload, '$.price') THEN 'absent'
                ELSE json_type(payload, '$.price') END AS price_t,
           json_extract(payload, '$.price')::VARCHAR AS price_raw
    FROM typed
)
SELECT submission_id,
       CASE WHEN ok THEN CASE id_t
            WHEN 'absent' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN CASE WHEN regexp_full_match(id_raw, '-?[0-9]+') THEN 'integer' ELSE 'number' END
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'other' END END AS id_type,
       CASE WHEN ok THEN CASE price_t
            WHEN 'absent' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN CASE WHEN regexp_full_match(price_raw, '-?[0-9]+') THEN 'integer' ELSE 'number' END
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'other' END END AS price_type
FROM kinds

-- uses: steam_flat
SELECT app_id, fetched_at, file_name, coalesce(json_type(data) = 'OBJECT', false) AS has_data
FROM steam_unwrapped

SELECT app_id, body, fetched_at, file_name FROM steam_responses WHERE status = 200

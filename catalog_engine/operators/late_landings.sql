SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS n_responses,
       count(*) FILTER (WHERE date_diff('day', CAST(fetched_at AS DATE), CAST(landed_at AS DATE)) > 0) AS n_late,
       CAST(max(date_diff('day', CAST(fetched_at AS DATE), CAST(landed_at AS DATE))) AS INTEGER) AS max_lag_days
FROM steam_responses
GROUP BY 1

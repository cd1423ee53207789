SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS n_fetches,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) > CAST(fetched_at AS DATE)) AS n_late,
       max(date_diff('microsecond', fetched_at, landed_at)) / 1e6 AS max_lag_seconds,
       max(CAST(landed_at AS DATE)) AS complete_day
FROM (SELECT file_name, fetched_at, min(landed_at) AS landed_at FROM gog_landings GROUP BY ALL)
GROUP BY 1

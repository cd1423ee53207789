SELECT CAST(search_datetime AS DATE) AS event_day, count(DISTINCT search_id) AS n_searches,
       count(DISTINCT user_id) AS n_users
FROM searches
GROUP BY 1

SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, device, count(DISTINCT user_id) AS users,
       count(*) AS events, count(DISTINCT user_id) FILTER (WHERE action = 'purchase') AS buyers
FROM clicks GROUP BY 1, 2

, gaps AS (
  SELECT user_id, event_id, event_time, action, product_id,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM clicks WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps
)
SELECT user_id, timezone('UTC', min(event_time)) AS session_start,
       timezone('UTC', max(event_time)) AS last_event, count(*) AS events,
       count(*) FILTER (WHERE action = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, session_no

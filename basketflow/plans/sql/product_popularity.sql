SELECT product_id, CAST(sum(weight) AS BIGINT) AS popularity, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'purchase') AS purchases
FROM weighted, params WHERE product_id IS NOT NULL AND event_time < params.t
GROUP BY product_id

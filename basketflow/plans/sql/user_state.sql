SELECT user_id, count(*) AS events, count(*) FILTER (WHERE action = 'purchase') AS purchases,
       timezone('UTC', max(event_time)) AS last_time,
       arg_max(product_id, (event_time, event_id)) FILTER (WHERE product_id IS NOT NULL) AS last_product_id
FROM clicks GROUP BY user_id

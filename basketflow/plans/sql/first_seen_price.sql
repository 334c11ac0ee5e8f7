SELECT product_id, arg_min(price_cents, (change_time, version)) AS first_price_cents,
       arg_min(version, (change_time, version)) AS first_version,
       timezone('UTC', min(change_time)) AS first_change_time
FROM product_changes WHERE op = 'upsert' AND price_cents IS NOT NULL
GROUP BY product_id

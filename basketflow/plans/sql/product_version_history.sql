SELECT product_id, version, op, timezone('UTC', change_time) AS valid_from,
       timezone('UTC', next_time) AS valid_to, op = 'upsert' AS is_live, category, price_cents, in_stock
FROM product_history

SELECT product_id, version, timezone('UTC', change_time) AS change_time, category, brand, title,
       price_cents, in_stock
FROM product_live

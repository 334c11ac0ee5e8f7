SELECT event_id, timezone('UTC', event_time) AS event_time, user_id, product_id, action, version,
       category, brand, price_cents, in_stock
FROM enriched

SELECT event_id, timezone('UTC', event_time) AS event_time, user_id, product_id,
       raw_action AS action, value, topic_partition, record_offset
FROM clicks

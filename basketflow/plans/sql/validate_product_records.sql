SELECT topic_partition, record_offset, timezone('UTC', record_time) AS record_time, reason, record_value
FROM product_checked WHERE reason IS NOT NULL

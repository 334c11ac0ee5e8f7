click_txt AS (
  SELECT topic_partition, record_offset, record_time, batch_id, record_key, record_value,
         try(decode(record_value)) AS txt
  FROM click_records
),
click_checked AS (
  SELECT *,
    CASE
      WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'empty'
      WHEN txt IS NULL THEN 'malformed'
      WHEN regexp_full_match(txt, '\s*') THEN 'empty'
      WHEN NOT json_valid(txt) THEN 'malformed'
      WHEN json_type(txt) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(json_type(txt, '$.event_id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.user_id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.product_id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.value'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(txt, '$.event_time'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.action'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.device'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.page_url'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.query'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR (txt ->> '$.event_time' IS NOT NULL AND NOT coalesce(
              regexp_full_match(txt ->> '$.event_time',
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              AND try_cast(txt ->> '$.event_time' AS TIMESTAMPTZ) IS NOT NULL, false))
        THEN 'malformed'
      WHEN txt ->> '$.event_id' IS NULL OR txt ->> '$.event_time' IS NULL
        OR txt ->> '$.user_id' IS NULL OR txt ->> '$.action' IS NULL THEN 'missing_field'
    END AS reason
  FROM click_txt
),
click_valid AS (
  SELECT topic_partition, record_offset, record_time, batch_id,
         CAST(txt ->> '$.event_id' AS BIGINT) AS event_id,
         CAST(txt ->> '$.event_time' AS TIMESTAMPTZ) AS event_time,
         CAST(txt ->> '$.user_id' AS BIGINT) AS user_id,
         CAST(txt ->> '$.product_id' AS BIGINT) AS product_id,
         txt ->> '$.action' AS raw_action,
         CAST(txt ->> '$.value' AS DOUBLE) AS value,
         txt ->> '$.device' AS device,
         txt ->> '$.query' AS query
  FROM click_checked WHERE reason IS NULL
),
click_first AS (
  SELECT * FROM click_valid
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY record_time, topic_partition, record_offset) = 1
),
clicks AS (
  SELECT event_id, event_time, user_id, product_id,
         lower(regexp_replace(raw_action, '^\s+|\s+$', '', 'g')) AS action, raw_action,
         value, device, query, record_time, batch_id, topic_partition, record_offset
  FROM click_first
),
product_txt AS (
  SELECT topic_partition, record_offset, record_time, record_value,
         try(decode(record_value)) AS txt
  FROM product_records
),
product_checked AS (
  SELECT *,
    CASE
      WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'empty'
      WHEN txt IS NULL THEN 'malformed'
      WHEN regexp_full_match(txt, '\s*') THEN 'empty'
      WHEN NOT json_valid(txt) THEN 'malformed'
      WHEN json_type(txt) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(json_type(txt, '$.product_id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.version'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.price_cents'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.change_time'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.op'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.category'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.brand'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.title'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.currency'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.in_stock'), 'NULL') NOT IN ('NULL', 'BOOLEAN')
        OR coalesce(json_type(txt, '$.attrs'), 'NULL') NOT IN ('NULL', 'OBJECT')
        OR (txt ->> '$.op' IS NOT NULL AND txt ->> '$.op' NOT IN ('upsert', 'delete'))
        OR (txt ->> '$.change_time' IS NOT NULL AND NOT coalesce(
              regexp_full_match(txt ->> '$.change_time',
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              AND try_cast(txt ->> '$.change_time' AS TIMESTAMPTZ) IS NOT NULL, false))
        THEN 'malformed'
      WHEN txt ->> '$.product_id' IS NULL OR txt ->> '$.version' IS NULL
        OR txt ->> '$.change_time' IS NULL OR txt ->> '$.op' IS NULL THEN 'missing_field'
    END AS reason
  FROM product_txt
),
product_valid AS (
  SELECT record_time, topic_partition, record_offset,
         CAST(txt ->> '$.product_id' AS BIGINT) AS product_id,
         CAST(txt ->> '$.version' AS BIGINT) AS version,
         CAST(txt ->> '$.change_time' AS TIMESTAMPTZ) AS change_time,
         txt ->> '$.op' AS op,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN txt ->> '$.category' END AS category,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN txt ->> '$.brand' END AS brand,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN txt ->> '$.title' END AS title,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN CAST(txt ->> '$.price_cents' AS BIGINT) END AS price_cents,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN txt ->> '$.currency' END AS currency,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN CAST(txt ->> '$.in_stock' AS BOOLEAN) END AS in_stock
  FROM product_checked WHERE reason IS NULL
),
product_changes AS (
  SELECT * FROM product_valid
  QUALIFY row_number() OVER (PARTITION BY product_id, version
                             ORDER BY record_time, topic_partition, record_offset) = 1
),
promo_txt AS (
  SELECT topic_partition, record_offset, record_time, record_value,
         try(decode(record_value)) AS txt
  FROM promo_records
),
promo_checked AS (
  SELECT *,
    CASE
      WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'empty'
      WHEN txt IS NULL THEN 'malformed'
      WHEN regexp_full_match(txt, '\s*') THEN 'empty'
      WHEN NOT json_valid(txt) THEN 'malformed'
      WHEN json_type(txt) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(json_type(txt, '$.rule_id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.version'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.min_price_cents'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.priority'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.boost_pct'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(txt, '$.change_time'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.valid_from'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.valid_to'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.op'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(txt, '$.category'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR (txt ->> '$.op' IS NOT NULL AND txt ->> '$.op' NOT IN ('upsert', 'delete'))
        THEN 'malformed'
      WHEN txt ->> '$.rule_id' IS NULL OR txt ->> '$.version' IS NULL
        OR txt ->> '$.change_time' IS NULL OR txt ->> '$.op' IS NULL THEN 'missing_field'
    END AS reason
  FROM promo_txt
),
promo_valid AS (
  SELECT record_time, topic_partition, record_offset,
         CAST(txt ->> '$.rule_id' AS BIGINT) AS rule_id,
         CAST(txt ->> '$.version' AS BIGINT) AS version,
         CAST(txt ->> '$.change_time' AS TIMESTAMPTZ) AS change_time,
         txt ->> '$.op' AS op,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN txt ->> '$.category' END AS category,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN CAST(txt ->> '$.min_price_cents' AS BIGINT) END AS min_price_cents,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN CAST(txt ->> '$.valid_from' AS TIMESTAMPTZ) END AS valid_from,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN CAST(txt ->> '$.valid_to' AS TIMESTAMPTZ) END AS valid_to,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN CAST(txt ->> '$.priority' AS INTEGER) END AS priority,
         CASE WHEN txt ->> '$.op' = 'upsert' THEN CAST(txt ->> '$.boost_pct' AS INTEGER) END AS boost_pct
  FROM promo_checked WHERE reason IS NULL
),
promo_changes AS (
  SELECT * FROM promo_valid
  QUALIFY row_number() OVER (PARTITION BY rule_id, version
                             ORDER BY record_time, topic_partition, record_offset) = 1
),
params AS (
  SELECT TIMESTAMPTZ '2026-03-31 00:00:00+00' AS t
),
product_history AS (
  SELECT c.*, lead(change_time) OVER (PARTITION BY product_id ORDER BY change_time, version) AS next_time
  FROM product_changes c
),
product_live AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY product_id ORDER BY change_time DESC, version DESC) AS rn
    FROM product_changes c, params WHERE c.change_time <= params.t) s
  WHERE rn = 1 AND op = 'upsert'
),
weighted AS (
  SELECT c.*, CAST(CASE action WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'purchase' THEN 5 END AS BIGINT) AS weight
  FROM clicks c WHERE action IN ('view', 'click', 'purchase')
),
enriched AS (
  SELECT c.*, CASE WHEN h.op = 'upsert' THEN h.version END AS version,
         CASE WHEN h.op = 'upsert' THEN h.category END AS category,
         CASE WHEN h.op = 'upsert' THEN h.brand END AS brand,
         CASE WHEN h.op = 'upsert' THEN h.price_cents END AS price_cents,
         CASE WHEN h.op = 'upsert' THEN h.in_stock END AS in_stock
  FROM clicks c LEFT JOIN product_history h
    ON c.product_id = h.product_id AND c.event_time >= h.change_time
   AND (h.next_time IS NULL OR c.event_time < h.next_time)
)

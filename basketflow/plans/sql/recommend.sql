, signals AS (
  SELECT w.* FROM weighted w, params WHERE w.event_time < params.t
), affinity AS (
  SELECT e.user_id, e.category, sum(s.weight) AS affinity
  FROM signals s JOIN enriched e USING (event_id)
  WHERE e.version IS NOT NULL GROUP BY 1, 2
), popularity AS (
  SELECT product_id, sum(weight) AS popularity FROM signals WHERE product_id IS NOT NULL GROUP BY 1
), pool AS (
  SELECT l.product_id, l.category, l.price_cents, p.popularity,
         row_number() OVER (PARTITION BY l.category ORDER BY p.popularity DESC, l.product_id) AS rnk
  FROM product_live l JOIN popularity p USING (product_id) WHERE l.in_stock
), rules AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY rule_id ORDER BY change_time DESC, version DESC) AS rn
    FROM promo_changes r, params WHERE r.change_time <= params.t) s
  WHERE rn = 1 AND op = 'upsert'
), active AS (
  SELECT r.* FROM rules r, params
  WHERE r.valid_from <= params.t AND (r.valid_to IS NULL OR params.t < r.valid_to)
), offers AS (
  SELECT p.product_id, p.category, p.popularity, a.rule_id, coalesce(a.boost_pct, 0) AS boost_pct,
         row_number() OVER (PARTITION BY p.product_id ORDER BY a.priority DESC NULLS LAST, a.rule_id) AS orn
  FROM pool p LEFT JOIN active a
    ON (a.category IS NULL OR a.category = p.category)
   AND (a.min_price_cents IS NULL OR (p.price_cents IS NOT NULL AND p.price_cents >= a.min_price_cents))
  WHERE p.rnk <= 10
), bought AS (
  SELECT DISTINCT user_id, product_id FROM signals WHERE action = 'purchase' AND product_id IS NOT NULL
), scored AS (
  SELECT a.user_id, o.product_id, o.rule_id,
         CAST(a.affinity * o.popularity * (100 + o.boost_pct) AS BIGINT) AS score
  FROM affinity a JOIN offers o ON a.category = o.category AND o.orn = 1
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = a.user_id AND b.product_id = o.product_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS slot FROM scored
)
SELECT user_id, TIMESTAMP '2026-03-31 00:00:00' AS as_of, CAST(slot AS BIGINT) AS slot, product_id,
       score, rule_id
FROM ranked WHERE slot <= 3

SELECT rule_id, version, category, min_price_cents, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', valid_to) AS valid_to, priority, boost_pct,
       coalesce(valid_from <= t AND (valid_to IS NULL OR t < valid_to), false) AS active
FROM (
  SELECT r.*, params.t, row_number() OVER (PARTITION BY rule_id ORDER BY change_time DESC, version DESC) AS rn
  FROM promo_changes r, params WHERE r.change_time <= params.t) s
WHERE rn = 1 AND op = 'upsert'

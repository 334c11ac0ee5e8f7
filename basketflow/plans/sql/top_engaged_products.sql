, per AS (
  SELECT user_id, product_id, CAST(sum(weight) AS BIGINT) AS weight
  FROM weighted WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, rank, product_id, weight FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, product_id) AS BIGINT) AS rank
  FROM per) r
WHERE rank <= 3

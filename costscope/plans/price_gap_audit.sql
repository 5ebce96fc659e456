-- Uncovered periods between a key's first start and its last coverage.
WITH p AS (
  SELECT account_id, cloud, sku_name, usage_unit, price_start_time AS s,
         COALESCE(price_end_time, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS e
  FROM list_prices
),
w AS (
  SELECT *, MAX(e) OVER (PARTITION BY account_id, cloud, sku_name, usage_unit ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
  FROM p
)
SELECT DISTINCT account_id, cloud, sku_name, usage_unit,
       timezone('UTC', covered_to) AS gap_start, timezone('UTC', s) AS gap_end
FROM w WHERE covered_to < s

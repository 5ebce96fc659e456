-- Touching or overlapping intervals of one key, currency and price merged.
WITH p AS (
  SELECT account_id, cloud, sku_name, usage_unit, currency_code, pricing.effective_list."default" AS unit_price,
         price_start_time AS s, price_end_time AS e
  FROM list_prices
),
w AS (
  SELECT *, MAX(COALESCE(e, TIMESTAMPTZ '9999-12-31 00:00:00+00')) OVER (
              PARTITION BY account_id, cloud, sku_name, usage_unit, currency_code, unit_price
              ORDER BY s, COALESCE(e, TIMESTAMPTZ '9999-12-31 00:00:00+00')
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
  FROM p
),
isl AS (
  SELECT *, SUM(CASE WHEN covered_to IS NULL OR s > covered_to THEN 1 ELSE 0 END) OVER (
              PARTITION BY account_id, cloud, sku_name, usage_unit, currency_code, unit_price
              ORDER BY s, COALESCE(e, TIMESTAMPTZ '9999-12-31 00:00:00+00')
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM w
)
SELECT account_id, cloud, sku_name, usage_unit, currency_code, unit_price,
       timezone('UTC', MIN(s)) AS valid_from,
       timezone('UTC', CASE WHEN COUNT(*) FILTER (WHERE e IS NULL) > 0 THEN NULL ELSE MAX(e) END) AS valid_to,
       CAST(COUNT(*) AS BIGINT) AS source_rows
FROM isl
GROUP BY account_id, cloud, sku_name, usage_unit, currency_code, unit_price, island

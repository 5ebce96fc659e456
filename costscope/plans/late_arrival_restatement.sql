-- Known and late cost per usage date around a cutoff.
WITH priced AS (
  SELECT u.usage_date, u.ingestion_date <= $cutoff AS known, CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
    FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product AND u.usage_date <= $cutoff
),
g AS (
  SELECT usage_date,
         COUNT(*) FILTER (WHERE known) AS known_records, COALESCE(SUM(cost) FILTER (WHERE known), 0) AS known_cost,
         COUNT(*) FILTER (WHERE NOT known) AS late_records, COALESCE(SUM(cost) FILTER (WHERE NOT known), 0) AS late_cost
  FROM priced GROUP BY usage_date
)
SELECT usage_date, CAST(known_records AS BIGINT) AS known_records, known_cost,
       CAST(late_records AS BIGINT) AS late_records, late_cost, known_cost + late_cost AS total_cost,
       CAST(late_cost AS DOUBLE) / NULLIF(CAST(known_cost + late_cost AS DOUBLE), 0) AS late_share
FROM g

-- One-hour windows every fifteen minutes: each row falls in the four windows starting in the hour before it.
WITH priced AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', u.usage_start_time)) AS b, u.workspace_id, CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
    FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
)
SELECT b - k * INTERVAL 15 MINUTE AS window_start, workspace_id,
       CAST(COUNT(*) AS BIGINT) AS billing_records, SUM(cost) AS list_cost
FROM priced CROSS JOIN range(4) r(k)
GROUP BY 1, 2

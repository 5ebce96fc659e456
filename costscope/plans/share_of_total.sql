-- Each workspace's lifetime cost and its share of all cost.
WITH per AS (
  SELECT u.workspace_id, COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1
)
SELECT workspace_id, list_cost,
       CAST(list_cost AS DOUBLE) / NULLIF(CAST(SUM(list_cost) OVER () AS DOUBLE), 0) AS share_of_cost
FROM per

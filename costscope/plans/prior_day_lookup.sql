-- Daily workspace cost beside the previous calendar date's cost.
WITH daily AS (
  SELECT u.usage_date AS d, u.workspace_id AS ws, SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2
)
SELECT d.d AS usage_date, d.ws AS workspace_id, d.cost AS list_cost, p.cost AS prior_day_cost
FROM daily d LEFT JOIN daily p ON p.ws = d.ws AND p.d = d.d - 1

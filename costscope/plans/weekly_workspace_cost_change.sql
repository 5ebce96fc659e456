-- Weekly workspace cost against the calendar week before.
WITH weekly AS (
  SELECT CAST(date_trunc('week', u.usage_date) AS DATE) AS week_start, u.workspace_id,
         COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2
)
SELECT w.week_start, w.workspace_id, w.list_cost, p.list_cost AS prior_week_cost,
       CAST(w.list_cost - p.list_cost AS DOUBLE) / NULLIF(CAST(p.list_cost AS DOUBLE), 0) AS week_change
FROM weekly w
LEFT JOIN weekly p ON p.workspace_id = w.workspace_id AND p.week_start = w.week_start - 7

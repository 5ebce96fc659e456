-- Cost by ISO weekday and UTC hour per workspace, per active day.
WITH g AS (
  SELECT u.workspace_id,
         CAST(isodow(timezone('UTC', u.usage_start_time)) AS INTEGER) AS day_of_week,
         CAST(hour(timezone('UTC', u.usage_start_time)) AS INTEGER) AS hour_of_day,
         COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost,
         COUNT(DISTINCT u.usage_date) AS active_days
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2, 3
)
SELECT workspace_id, day_of_week, hour_of_day, list_cost, CAST(active_days AS BIGINT) AS active_days,
       CAST(list_cost AS DOUBLE) / active_days AS avg_cost_per_active_day
FROM g

-- First dates on which the straight-line month-end projection and the actual month-to-date cost reached the budget.
WITH daily AS (
  SELECT u.usage_date, u.account_id,
         COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS daily_cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2
),
mtd AS (
  SELECT *, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month,
         SUM(daily_cost) OVER (PARTITION BY account_id, date_trunc('month', usage_date) ORDER BY usage_date) AS mtd_cost
  FROM daily
),
proj AS (
  SELECT *, CAST(mtd_cost AS DOUBLE) / day(usage_date) * day(last_day(usage_date)) AS projected FROM mtd
)
SELECT account_id, usage_month,
       arg_max(mtd_cost, usage_date) AS month_cost,
       arg_max(projected, usage_date) AS last_projection,
       MIN(usage_date) FILTER (WHERE projected >= $budget) AS projected_crossing_date,
       MIN(usage_date) FILTER (WHERE CAST(mtd_cost AS DOUBLE) >= $budget) AS crossing_date,
       CAST(MIN(usage_date) FILTER (WHERE CAST(mtd_cost AS DOUBLE) >= $budget)
            - MIN(usage_date) FILTER (WHERE projected >= $budget) AS INTEGER) AS warning_days
FROM proj
GROUP BY 1, 2

-- First day of each account-month whose month-to-date cost reached the budget.
WITH daily AS (
  SELECT u.usage_date, u.account_id, COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS daily_cost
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
  SELECT usage_date, account_id, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month,
         SUM(daily_cost) OVER (PARTITION BY account_id, date_trunc('month', usage_date) ORDER BY usage_date) AS mtd_cost
  FROM daily
)
SELECT account_id, usage_month,
       SUM(CASE WHEN usage_date = last_day THEN mtd_cost END) AS month_cost,
       MIN(CASE WHEN mtd_cost >= $budget THEN usage_date END) AS crossing_date,
       CAST(date_diff('day', usage_month, MIN(CASE WHEN mtd_cost >= $budget THEN usage_date END)) AS INTEGER) AS days_to_cross
FROM (SELECT *, MAX(usage_date) OVER (PARTITION BY account_id, usage_month) AS last_day FROM mtd)
GROUP BY account_id, usage_month

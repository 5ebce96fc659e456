-- Daily and running month-to-date cost per account.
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
)
SELECT d.usage_date, d.account_id, d.daily_cost,
       (SELECT SUM(e.daily_cost) FROM daily e
         WHERE e.account_id = d.account_id AND e.usage_date <= d.usage_date
           AND e.usage_date >= CAST(date_trunc('month', d.usage_date) AS DATE)) AS mtd_cost
FROM daily d

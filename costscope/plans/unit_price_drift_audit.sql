-- Per day and price key: rates and currencies met by priced records, and the effective rate billed.
WITH g AS (
  SELECT u.usage_date, u.account_id, u.cloud, u.sku_name, u.usage_unit,
         CAST(COUNT(*) AS BIGINT) AS billing_records,
         SUM(u.usage_quantity) AS usage_quantity,
         SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost,
         MIN(lp.pricing.effective_list."default") AS min_unit_price,
         MAX(lp.pricing.effective_list."default") AS max_unit_price,
         CAST(COUNT(DISTINCT lp.currency_code) AS BIGINT) AS currencies
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2, 3, 4, 5
)
SELECT *,
       CAST(list_cost AS DOUBLE) / NULLIF(CAST(usage_quantity AS DOUBLE), 0) AS effective_unit_price,
       COALESCE(min_unit_price <> max_unit_price OR currencies > 1, FALSE) AS drifted
FROM g

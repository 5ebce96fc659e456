-- Summed cost over summed quantity per day and SKU, NULL when the quantity nets to zero.
SELECT u.usage_date, u.sku_name, SUM(u.usage_quantity) AS usage_quantity, SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost,
       SUM(CAST(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS DOUBLE)) / NULLIF(SUM(CAST(u.usage_quantity AS DOUBLE)), 0) AS effective_unit_price
FROM billing_usage u
JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product
GROUP BY 1, 2

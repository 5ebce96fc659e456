-- Each product row with every price row in force at its start; unpriced rows dropped.
SELECT u.record_id, u.usage_start_time, lp.currency_code, lp.pricing.effective_list."default" AS unit_price,
       TRUE AS price_matched
FROM billing_usage u
JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product

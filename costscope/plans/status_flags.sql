-- User and price status of every priced row; unpriced rows kept once.
SELECT u.record_id, lp.currency_code,
       CASE WHEN u.identity_metadata.run_as IS NULL THEN 'Missing' ELSE 'Populated' END AS user_status,
       CASE WHEN lp.account_id IS NULL THEN 'Missing price' ELSE 'Priced' END AS price_status
FROM billing_usage u
LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product

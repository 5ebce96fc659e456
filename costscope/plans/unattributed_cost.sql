-- Cost per day and workspace, and the part of it without a user.
SELECT u.usage_date, u.workspace_id, SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost,
       SUM(CASE WHEN u.identity_metadata.run_as IS NULL THEN CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" ELSE 0 END) AS unattributed_cost
FROM billing_usage u
LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product
GROUP BY 1, 2

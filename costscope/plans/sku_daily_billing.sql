-- Daily SKU totals, billed users and effective unit price, unpriced usage kept.
WITH priced AS (
  SELECT u.usage_date, u.account_id, u.workspace_id,
         COALESCE(u.usage_metadata.assistant.surface, 'Unknown') AS product,
         COALESCE(u.usage_metadata.assistant.channel, 'Unknown') AS channel,
         COALESCE(u.product_features.assistant.offering_type, 'Unknown') AS offering_type,
         u.sku_name, u.usage_unit,
         COALESCE(u.usage_type, 'Unknown') AS usage_type,
         u.record_type,
         COALESCE(lp.currency_code, 'Unknown') AS currency_code,
         CASE WHEN lp.account_id IS NOT NULL THEN 'Priced' ELSE 'Missing price' END AS price_status,
         u.identity_metadata.run_as AS run_as,
         u.usage_quantity,
         CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
  FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
    AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
)
SELECT usage_date, account_id, workspace_id, product, channel, offering_type, sku_name,
       usage_unit, usage_type, record_type, currency_code, price_status,
       CAST(COUNT(*) AS BIGINT) AS billing_records,
       CAST(COUNT(DISTINCT run_as) AS BIGINT) AS distinct_billed_users,
       ROUND(SUM(usage_quantity), 6) AS usage_quantity,
       ROUND(SUM(cost), 6) AS list_cost,
       ROUND(SUM(cost) / NULLIF(SUM(usage_quantity), 0), 6) AS effective_unit_price
FROM priced
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12

-- Hourly totals over eighteen labelled keys, unpriced usage kept.
WITH priced AS (
  SELECT u.usage_date,
         date_trunc('hour', timezone('UTC', u.usage_start_time)) AS usage_hour_utc,
         u.account_id, u.workspace_id,
         u.identity_metadata.run_as AS run_as,
         u.usage_metadata.assistant.surface AS surface,
         u.usage_metadata.assistant.channel AS channel,
         u.usage_metadata.assistant.agent_id AS agent_id,
         u.product_features.assistant.offering_type AS offering_type,
         u.cloud, u.sku_name, u.usage_unit, u.usage_type, u.record_type,
         lp.currency_code, lp.account_id IS NOT NULL AS matched,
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
SELECT usage_date, usage_hour_utc, account_id, workspace_id,
       run_as AS attributed_user_name,
       COALESCE(run_as, 'Unattributed') AS user_name,
       CASE WHEN run_as IS NULL THEN 'Missing' ELSE 'Populated' END AS user_attribution_status,
       COALESCE(surface, 'Unknown') AS surface,
       COALESCE(channel, 'Unknown') AS channel,
       COALESCE(agent_id, 'Not available') AS agent_id,
       COALESCE(offering_type, 'Unknown') AS offering_type,
       cloud, sku_name, usage_unit,
       COALESCE(usage_type, 'Unknown') AS usage_type,
       record_type,
       COALESCE(currency_code, 'Unknown') AS currency_code,
       CASE WHEN matched THEN 'Priced' ELSE 'Missing price' END AS price_status,
       CAST(COUNT(*) AS BIGINT) AS billing_records,
       ROUND(SUM(usage_quantity), 6) AS usage_quantity,
       ROUND(SUM(cost), 6) AS list_cost
FROM priced
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18

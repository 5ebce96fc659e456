-- Lifetime reach and cost of each agent or space, unpriced rows counted.
SELECT u.usage_metadata.assistant.agent_id AS agent_id,
       CAST(COUNT(*) AS BIGINT) AS billing_records,
       CAST(COUNT(DISTINCT u.workspace_id) AS BIGINT) AS distinct_workspaces,
       CAST(COUNT(DISTINCT u.identity_metadata.run_as) AS BIGINT) AS distinct_users,
       SUM(u.usage_quantity) AS usage_quantity,
       SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost,
       timezone('UTC', MIN(u.usage_start_time)) AS first_usage,
       timezone('UTC', MAX(u.usage_start_time)) AS last_usage
  FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product AND u.usage_metadata.assistant.agent_id IS NOT NULL
GROUP BY 1

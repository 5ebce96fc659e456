-- Each priced row once per leaderboard dimension; rows without an agent skip the agent one.
WITH priced AS (
  SELECT u.record_id, u.identity_metadata.run_as AS run_as, u.workspace_id,
         u.usage_metadata.assistant.surface AS surface, u.usage_metadata.assistant.channel AS channel,
         u.usage_metadata.assistant.agent_id AS agent_id, u.sku_name, CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS list_cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
)
SELECT record_id, 'User' AS dimension_type, COALESCE(run_as, 'Unattributed') AS dimension_value, list_cost FROM priced
UNION ALL SELECT record_id, 'Workspace', workspace_id, list_cost FROM priced
UNION ALL SELECT record_id, 'Surface', COALESCE(surface, 'Unknown'), list_cost FROM priced
UNION ALL SELECT record_id, 'Channel', COALESCE(channel, 'Unknown'), list_cost FROM priced
UNION ALL SELECT record_id, 'Agent or space ID', agent_id, list_cost FROM priced WHERE agent_id IS NOT NULL
UNION ALL SELECT record_id, 'SKU', sku_name, list_cost FROM priced

-- Every in-scope record joined to each price row in force at its start; newest first.
WITH scoped AS (
  SELECT * FROM billing_usage
  WHERE billing_origin_product = $product
    AND usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR workspace_id = $workspace_id)
),
priced AS (
  SELECT u.*, lp.currency_code, lp.pricing.effective_list."default" AS unit_price,
         CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
  FROM scoped u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
)
SELECT record_id,
       timezone('UTC', usage_start_time) AS usage_start_time,
       timezone('UTC', usage_end_time) AS usage_end_time,
       usage_date, ingestion_date, account_id, workspace_id,
       identity_metadata.run_as AS user_name,
       identity_metadata.created_by AS created_by,
       identity_metadata.owned_by AS owned_by,
       identity_metadata.run_by AS run_by,
       usage_metadata.assistant.surface AS surface,
       usage_metadata.assistant.channel AS channel,
       usage_metadata.assistant.agent_id AS agent_id,
       product_features.assistant.offering_type AS offering_type,
       cloud, sku_name, usage_unit, usage_type, record_type, usage_quantity,
       currency_code,
       unit_price AS effective_list_unit_price,
       ROUND(cost, 6) AS list_cost
FROM priced
ORDER BY usage_start_time DESC NULLS LAST, list_cost DESC NULLS LAST

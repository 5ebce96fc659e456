-- The stream sink holds the same rows as the priced-usage table.
SELECT u.record_id, u.usage_date, timezone('UTC', u.usage_start_time) AS usage_start_time, u.ingestion_date,
       u.account_id, u.workspace_id, u.identity_metadata.run_as AS run_as,
       u.usage_metadata.assistant.surface AS surface, u.usage_metadata.assistant.channel AS channel,
       u.usage_metadata.assistant.agent_id AS agent_id, u.cloud, u.sku_name, u.usage_unit, u.record_type,
       u.usage_quantity, lp.account_id IS NOT NULL AS price_matched, lp.currency_code,
       lp.pricing.effective_list."default" AS unit_price, CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS list_cost
  FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product

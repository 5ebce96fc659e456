-- Billed users with no in-window interaction in the same workspace.
SELECT u.workspace_id, u.identity_metadata.run_as AS user_name,
       CAST(COUNT(*) AS BIGINT) AS billing_records, SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost
  FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
  AND u.identity_metadata.run_as IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM assistant_events e
    WHERE e.event_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR workspace_id = $workspace_id)
      AND e.workspace_id = u.workspace_id AND e.initiated_by = u.identity_metadata.run_as)
GROUP BY 1, 2

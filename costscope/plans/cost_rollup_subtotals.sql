-- Account, workspace and SKU cost with subtotals, via GROUPING SETS.
SELECT CAST(CASE GROUPING(u.account_id, u.workspace_id, u.sku_name)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS rollup_level,
       u.account_id, u.workspace_id, u.sku_name,
       CAST(COUNT(*) AS BIGINT) AS billing_records,
       SUM(u.usage_quantity) AS usage_quantity,
       SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost
  FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product
  AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
  AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
GROUP BY GROUPING SETS ((u.account_id, u.workspace_id, u.sku_name), (u.account_id, u.workspace_id), (u.account_id), ())

-- Adoption profile per billed user, unpriced rows kept.
SELECT u.identity_metadata.run_as AS user_name,
       MIN(u.usage_date) AS first_usage_date, MAX(u.usage_date) AS last_usage_date,
       CAST(COUNT(DISTINCT u.usage_date) AS BIGINT) AS active_days,
       CAST(COUNT(DISTINCT u.workspace_id) AS BIGINT) AS distinct_workspaces,
       SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost
  FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product AND u.identity_metadata.run_as IS NOT NULL
GROUP BY 1

-- Every user's lifetime cost in a workspace with its rank there.
WITH per AS (
  SELECT u.workspace_id, COALESCE(u.identity_metadata.run_as, 'Unattributed') AS user_name,
         COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2
)
SELECT workspace_id, user_name, list_cost,
       CAST(ROW_NUMBER() OVER (PARTITION BY workspace_id ORDER BY list_cost DESC NULLS LAST, user_name ASC NULLS FIRST)
            AS INTEGER) AS cost_rank
FROM per

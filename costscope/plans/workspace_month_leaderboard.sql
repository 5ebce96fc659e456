-- Top workspaces per month by cost, shares of the month's total.
WITH per AS (
  SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS usage_month, u.workspace_id,
         COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2
),
ranked AS (
  SELECT usage_month, workspace_id, list_cost,
         CAST(list_cost AS DOUBLE) / NULLIF(CAST(SUM(list_cost) OVER (PARTITION BY usage_month) AS DOUBLE), 0) AS share,
         ROW_NUMBER() OVER (PARTITION BY usage_month ORDER BY list_cost DESC, workspace_id ASC NULLS FIRST) AS cost_rank
  FROM per
)
SELECT usage_month, CAST(cost_rank AS INTEGER) AS cost_rank, workspace_id, list_cost, share
FROM ranked WHERE cost_rank <= $n

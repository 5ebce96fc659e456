-- Workspace and SKU leaderboards by lifetime cost, one row per rank.
WITH priced AS (
  SELECT u.workspace_id, u.sku_name, CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
),
per AS (
  SELECT 'Workspace' AS board, workspace_id AS val, SUM(cost) AS cost FROM priced GROUP BY 2
  UNION ALL
  SELECT 'SKU', sku_name, SUM(cost) FROM priced GROUP BY 2
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY board ORDER BY cost DESC NULLS LAST, val ASC NULLS FIRST) AS r FROM per
)
SELECT CAST(r AS INTEGER) AS driver_rank,
       MAX(val) FILTER (WHERE board = 'Workspace') AS top_workspace,
       MAX(cost) FILTER (WHERE board = 'Workspace') AS top_workspace_cost,
       MAX(val) FILTER (WHERE board = 'SKU') AS top_sku,
       MAX(cost) FILTER (WHERE board = 'SKU') AS top_sku_cost
FROM ranked WHERE r <= $n
GROUP BY r

-- Monthly cost concentration: shares of the 1, 10 and 100 costliest workspaces and the sum of squared shares.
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
  SELECT *, ROW_NUMBER() OVER (PARTITION BY usage_month ORDER BY list_cost DESC, workspace_id) AS r FROM per
)
SELECT usage_month,
       CAST(COUNT(*) AS BIGINT) AS workspaces,
       SUM(list_cost) AS list_cost,
       CAST(SUM(list_cost) FILTER (WHERE r <= 1) AS DOUBLE) / NULLIF(CAST(SUM(list_cost) AS DOUBLE), 0) AS top1_share,
       CAST(SUM(list_cost) FILTER (WHERE r <= 10) AS DOUBLE) / NULLIF(CAST(SUM(list_cost) AS DOUBLE), 0) AS top10_share,
       CAST(SUM(list_cost) FILTER (WHERE r <= 100) AS DOUBLE) / NULLIF(CAST(SUM(list_cost) AS DOUBLE), 0) AS top100_share,
       SUM(CAST(list_cost AS DOUBLE) * CAST(list_cost AS DOUBLE))
         / NULLIF(CAST(SUM(list_cost) AS DOUBLE) * CAST(SUM(list_cost) AS DOUBLE), 0) AS hhi
FROM ranked
GROUP BY usage_month

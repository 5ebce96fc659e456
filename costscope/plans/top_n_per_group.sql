-- The $n costliest SKUs of each workspace over its whole history.
WITH per AS (
  SELECT u.workspace_id, u.sku_name, COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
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
  SELECT *, ROW_NUMBER() OVER (PARTITION BY workspace_id ORDER BY list_cost DESC NULLS LAST, sku_name ASC NULLS FIRST) AS r
  FROM per
)
SELECT workspace_id, CAST(r AS INTEGER) AS cost_rank, sku_name, list_cost FROM ranked WHERE r <= $n

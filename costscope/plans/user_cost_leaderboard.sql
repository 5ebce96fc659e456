-- Top users per workspace over the window, priced usage only.
WITH per AS (
  SELECT u.workspace_id, COALESCE(u.identity_metadata.run_as, 'Unattributed') AS user_name,
         COUNT(*) AS billing_records, COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
    AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(list_cost AS DOUBLE) / NULLIF(CAST(SUM(list_cost) OVER (PARTITION BY workspace_id) AS DOUBLE), 0) AS share,
         ROW_NUMBER() OVER (PARTITION BY workspace_id ORDER BY list_cost DESC, user_name ASC) AS cost_rank
  FROM per
)
SELECT workspace_id, CAST(cost_rank AS INTEGER) AS cost_rank, user_name, CAST(billing_records AS BIGINT) AS billing_records,
       list_cost, share
FROM ranked WHERE cost_rank <= $n
